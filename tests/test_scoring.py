"""Test batch scoring, resumable runs and the pretrained model adapter on synthetic articles."""

import math
import random
from itertools import count

import pytest

from econpulse.plans.lake import get_usable_articles
from econpulse.schemas import RAW_NEWS, SCORES
from econpulse.scoring import runs
from econpulse.scoring.classifiers import (
    letter_count_classifier,
    make_pretrained_factory,
)
from econpulse.scoring.inference import score_articles
from econpulse.scoring.rescoring import rescore_news
from econpulse.scoring.runs_sql import (
    RAW_NEWS_TO_WAREHOUSE,
    SCORED_ARTICLES,
    STORED_NEWS_RESCORE,
)
from econpulse.sources.csv_exports import read_scores
from econpulse.sources.stored import StoredTable
from econpulse.warehouse.store import Warehouse
from tests.comparison import (
    assert_matches_sql,
    assert_dataframes_equal,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.odd_tables import write_table
from tests.tiny_model import write_tiny_model


def make_failing_classifier_factory(failing_call: int):
    """Return a factory whose classifiers each raise on call number `failing_call` (zero-based)."""

    def make_classifier():
        classify = letter_count_classifier()
        call_counter = count()

        def flaky_classify(texts):
            if next(call_counter) == failing_call:
                raise MemoryError("out of memory")
            return classify(texts)

        return flaky_classify

    return make_classifier


def article(
    path: str, row_no: int, article_id: int | None, day: int, content: str = "Body"
) -> tuple:
    return path, row_no, article_id, "Title", None, f"{day}/1/2020", content


def test_batch_size_is_bounded_and_missing_label_defaults_to_zero(spark):
    def make_classifier():
        return lambda texts: [{"positive": len(texts) / 128}] * len(texts)

    texts = spark.range(0, 300, 1, 1).selectExpr("'text' AS model_text")
    scored = (
        score_articles(texts, make_classifier)
        .groupBy("sentiment_score", "sentiment_label")
        .count()
    )
    assert collect_sorted_rows(scored) == [
        (44 / 128, "positive", 44),
        (1.0, "positive", 256),
    ]


def test_classifier_output_length_mismatch_fails_job(frame):
    with pytest.raises(Exception, match="gave 0 answers for 1 texts"):
        score_articles(
            frame("model_text string", [("x",)]), lambda: lambda texts: []
        ).collect()


def test_failed_batch_is_reported_and_retried_on_next_run(odd, tmp_path):
    articles = get_usable_articles(odd.raw_news)
    first = runs.score_resumable(
        articles, make_failing_classifier_factory(1), str(tmp_path), batch_size=2
    )
    assert first.total == articles.count() == first.done + first.remaining
    assert (first.done_before, first.done) == (0, first.scores.count())
    assert (
        collect_sorted_values(first.failures, "error")
        == ["MemoryError: out of memory"] * first.remaining
    )
    assert first.remaining > 0

    second = runs.score_resumable(articles, letter_count_classifier, str(tmp_path))
    assert (second.done_before, second.done, second.remaining) == (
        first.done,
        first.total,
        0,
    )
    assert_matches_sql(second.scores, SCORED_ARTICLES, odd.folder)


def test_interrupted_run_resumes_from_checkpoint(spark, odd, tmp_path, monkeypatch):
    articles = get_usable_articles(odd.raw_news)
    step_counter = count()

    def fail_on_second_step(*args, **kwargs):
        if next(step_counter) == 1:
            raise ConnectionError("stopped")
        return score_articles(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(runs, "score_articles", fail_on_second_step)
        runs.score_resumable(
            articles, letter_count_classifier, str(tmp_path), articles_per_save=60
        )

    resumed = runs.score_resumable(articles, letter_count_classifier, str(tmp_path))
    assert 0 < resumed.done_before < resumed.total
    assert_matches_sql(resumed.scores, SCORED_ARTICLES, odd.folder)


def test_assigned_ids_are_stable_with_late_arriving_news(spark, frame, tmp_path):
    rows = [article("a", 1, None, 9), article("a", 2, None, 8), article("a", 3, 40, 32)]
    runs.score_news(frame(RAW_NEWS, rows), letter_count_classifier, str(tmp_path))
    extended_df = frame(RAW_NEWS, [*rows, article("b", 1, None, 1)])
    scores = runs.score_news(extended_df, letter_count_classifier, str(tmp_path))

    ids = collect_sorted_rows(scores, "file_path", "row_no", "article_id")
    assert ids == [("a", 1, 42), ("a", 2, 41), ("b", 1, 43)]
    rejected = StoredTable(spark, f"{tmp_path}/rejected", runs.REJECTED_SCHEMA)
    assert collect_sorted_rows(rejected.read()) == [("a", 3, "32/1/2020", "bad_date")]
    assert_dataframes_equal(
        read_scores(spark, f"{tmp_path}/cache"), scores.select(SCORES.columns)
    )


def test_changed_row_is_rescored_and_conflicting_id_is_reassigned(frame, tmp_path):
    def score_rows(*rows: tuple) -> list[tuple]:
        scores = runs.score_news(
            frame(RAW_NEWS, rows), letter_count_classifier, str(tmp_path)
        )
        return collect_sorted_rows(
            scores, "file_path", "row_no", "article_id", "sentiment_score"
        )

    first = score_rows(
        article("a", 1, 40, 1), article("a", 2, None, 1), article("a", 3, 7, 1)
    )
    assert first == [("a", 1, 40, 0), ("a", 2, 41, 0), ("a", 3, 7, 0)]
    second = score_rows(
        article("a", 1, 40, 1, "eeee"), article("a", 3, 7, 32), article("b", 1, 41, 1)
    )
    assert second == [("a", 1, 40, 4 / 64), ("a", 2, 42, 0), ("b", 1, 41, 0)]


def test_task_count_scales_with_articles_not_cores():
    assert runs.plan_checkpoints(0, cores=2)[0] == 0
    assert runs.plan_checkpoints(500_000, cores=2) == (1, 50)
    assert runs.plan_checkpoints(10**9, cores=2) == (20, 5_000)


def test_worker_reuses_classifier_across_tasks(spark):
    def make_classifier():
        instance_id = random.SystemRandom().random()
        return lambda texts: [{"positive": instance_id}] * len(texts)

    texts = spark.range(0, 200, 1, 200).selectExpr("'text' AS model_text")
    assert (
        len(
            set(
                collect_sorted_values(
                    score_articles(texts, make_classifier), "sentiment_score"
                )
            )
        )
        < 100
    )


def test_failed_rescore_leaves_news_unchanged_and_completes_on_retry(
    spark, odd, tmp_path
):
    warehouse = Warehouse(spark, tmp_path, odd)
    run_dir = f"{tmp_path}/run"
    with pytest.raises(runs.IncompleteRunError):
        rescore_news(
            warehouse, odd.raw_news, make_failing_classifier_factory(0), run_dir
        )
    assert_dataframes_equal(warehouse.news, odd.news)

    rescore_news(warehouse, odd.raw_news, letter_count_classifier, run_dir)
    expected_sql = f"SELECT article_id, sentiment_score FROM ({STORED_NEWS_RESCORE})"
    assert_matches_sql(
        warehouse.news.select("article_id", "sentiment_score"), expected_sql, odd.folder
    )


def test_strict_mode_fails_on_invalid_date(odd, tmp_path):
    with pytest.raises(Exception, match="not a valid day-first date"):
        runs.score_news(
            odd.raw_news, letter_count_classifier, str(tmp_path), strict=True
        )


def test_news_is_loaded_only_when_fully_scored_and_never_scored_twice(
    spark, odd, tmp_path
):
    warehouse = Warehouse(spark, tmp_path, odd)
    with pytest.raises(runs.IncompleteRunError):
        runs.ingest_news(warehouse, odd.raw_news, make_failing_classifier_factory(0))
    assert warehouse.news.count() == odd.news.count()

    report = runs.ingest_news(warehouse, odd.raw_news, letter_count_classifier)
    assert_matches_sql(report.inserted, RAW_NEWS_TO_WAREHOUSE, odd.folder)
    assert (
        runs.ingest_news(
            warehouse, odd.raw_news, make_failing_classifier_factory(0)
        ).inserted_rows
        == 0
    )


def test_pretrained_model_scores_on_executors(spark, tmp_path):
    texts = ["gain gain", "one loss", "calm"]
    write_table(
        tmp_path,
        RAW_NEWS,
        [article("a", n, n, 1, text) for n, text in enumerate(texts)],
    )
    model_path = write_tiny_model(tmp_path / "model")
    scored = runs.news_scoring_pretrained(spark, str(tmp_path), model_path)
    _, labels, scores = zip(
        *collect_sorted_rows(scored, "row_no", "sentiment_label", "sentiment_score")
    )
    assert labels == ("positive", "negative", "neutral")
    expected = [(math.e**4 - 1) / (math.e**4 + 2), (1 - math.e**2) / (math.e**2 + 2), 0]
    assert scores == pytest.approx(expected, abs=1e-3)


def test_pretrained_model_truncates_input_to_512_tokens(tmp_path):
    classify = make_pretrained_factory(write_tiny_model(tmp_path))()
    at_limit, over_limit = classify(["word " * 511 + "gain", "word " * 512 + "gain"])
    assert (
        at_limit["positive"] > at_limit["negative"]
        and over_limit["positive"] == over_limit["negative"]
    )
