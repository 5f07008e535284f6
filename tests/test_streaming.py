"""Tests for streaming jobs, with shuffled micro-batches and replay after a simulated crash."""

import random
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from econpulse.plans.lake import with_title_key
from econpulse.schemas import MACRO, NEWS, RAW_NEWS, READINGS, SCORES
from econpulse.scoring.classifiers import letter_count_classifier
from econpulse.scoring.runs import REJECTED_SCHEMA
from econpulse.sources.stored import StoredTable
from econpulse.sources.tables import Tables
from econpulse.streaming import news, results_sql, series, wide_view
from econpulse.warehouse.news_load import prepare_scores_for_load, filter_new_articles
from econpulse.warehouse.store import Warehouse
from tests.comparison import (
    assert_matches_sql,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.odd_tables import generate_edge_case_tables, write_table


@pytest.fixture
def job_folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Write input tables in three parts and run a job after each. The second run fails after
    writing its batch but before committing it, so the third must replay that batch."""
    landing_dir = tmp_path / "landing"

    def run(job_factory, *specs):
        rng = random.Random(0)
        shuffled_rows = {
            spec: rng.sample(rows, len(rows))
            for spec, rows in generate_edge_case_tables().items()
        }

        def write_part_and_build_job(part: int):
            for spec in specs:
                write_table(
                    landing_dir, spec, shuffled_rows[spec][part::3], f"part-{part}"
                )
            return job_factory(
                *[Tables(spark, landing_dir).stream_table(spec, 1) for spec in specs]
            )

        write_part_and_build_job(0).catch_up()
        job = write_part_and_build_job(1)

        def write_then_fail(batch_df, label):
            job.on_batch(batch_df, label)
            raise ConnectionError("stopped")

        with pytest.raises(StreamingQueryException, match="stopped"):
            replace(job, on_batch=write_then_fail).catch_up()
        return write_part_and_build_job(2).catch_up()

    return run


def test_monthly_values(deliver, job_folder, odd_folder):
    result = deliver(lambda df: series.monthly_values_job(df, job_folder), READINGS)
    assert_matches_sql(result, results_sql.STREAM_MONTHLY_SERIES, odd_folder)


def test_latest_readings(deliver, job_folder, odd_folder):
    result = deliver(lambda df: series.latest_readings_job(df, job_folder), READINGS)
    assert_matches_sql(result, results_sql.STREAM_SERIES_LATEST, odd_folder)


def test_monthly_sentiment(deliver, job_folder, odd_folder):
    result = deliver(lambda df: news.monthly_sentiment_job(df, job_folder), NEWS)
    assert_matches_sql(result, results_sql.STREAM_MONTHLY_SENTIMENT, odd_folder)


def test_each_raw_row_is_scored_or_rejected_exactly_once(
    spark, deliver, job_folder, odd
):
    result = deliver(
        lambda df: news.build_scoring_job(df, letter_count_classifier, job_folder),
        RAW_NEWS,
    )
    assert_matches_sql(result, results_sql.STREAM_NEWS_SCORING, odd.folder)
    rejected_df = StoredTable(spark, f"{job_folder}/rejected", REJECTED_SCHEMA).read()
    assert result.count() + rejected_df.count() == odd.raw_news.count()


def test_new_headlines_are_deduplicated_to_one_source_row(deliver, job_folder, odd):
    result = deliver(
        lambda df: news.build_new_headlines_job(df, odd.title_keys, job_folder), SCORES
    )
    candidates_df = filter_new_articles(
        with_title_key(prepare_scores_for_load(odd.scores)), odd.title_keys
    )
    assert collect_sorted_values(result, "title_key") == sorted(
        set(collect_sorted_values(candidates_df, "title_key"))
    )
    assert set(collect_sorted_rows(result)) <= set(
        collect_sorted_rows(candidates_df, *result.columns)
    )


def test_wide_view(spark, deliver, job_folder, odd):
    warehouse = Warehouse(spark, job_folder, odd)
    for spec in (MACRO, NEWS):
        warehouse.stored(spec).create()
    result = deliver(
        lambda *streams: wide_view.build_wide_view_job(*streams, warehouse), MACRO, NEWS
    )
    assert_matches_sql(result, results_sql.STREAM_WIDE_VIEW, odd.folder)


def test_running_job_processes_new_files(spark, tmp_path, job_folder):
    articles = generate_edge_case_tables()[NEWS]
    write_table(tmp_path, NEWS, articles[:10], "first")
    job = news.monthly_sentiment_job(
        Tables(spark, tmp_path).stream_table(NEWS), job_folder
    )
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        Tables(spark, tmp_path).news.write.parquet(
            f"{tmp_path}/{NEWS.name}.parquet", "append"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert sum(collect_sorted_values(job.result(), "article_count")) == 20
