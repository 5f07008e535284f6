"""Resumable scoring runs that checkpoint their progress.

All state is stored under one run folder: `articles` (prepared articles with their ids), `rejected`
(rows rejected by the latest run), `attempts` (scores and errors from failed batches) and `cache`
(the CSV score cache). Progress is tracked by file, row number and content hash, so it stays valid
when more news arrives, and changed rows are rescored.
"""

import logging
import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from econpulse.operators.joins import salted_join
from econpulse.operators.ordering import assign_ids
from econpulse.plans.lake import is_usable, prepare_articles
from econpulse.schemas import RAW_ROW_KEY
from econpulse.scoring.classifiers import (
    ClassifierFactory,
    letter_count_classifier,
    make_pretrained_factory,
)
from econpulse.scoring.inference import BATCH_SIZE, score_articles
from econpulse.session import (
    run_concurrently,
    materialize,
    cache_per_worker,
    make_work_dir_path,
)
from econpulse.sources.csv_exports import write_scores
from econpulse.sources.stored import StoredTable
from econpulse.sources.tables import Tables
from econpulse.warehouse.news_load import load_news
from econpulse.warehouse.store import LoadReport, Warehouse

log = logging.getLogger(__name__)

ARTICLE_COLUMNS = (*RAW_ROW_KEY, "article_id", "news_date", "title", "model_text")
REJECTED_COLUMNS = (*RAW_ROW_KEY, "time_text", "reject_reason")
ARRIVAL_ORDER = ("news_date", *RAW_ROW_KEY)

_ARTICLE_BASE_SCHEMA = (
    "file_path string, row_no bigint, article_id bigint, news_date date, title string"
)
ARTICLE_SCHEMA = (
    f"{_ARTICLE_BASE_SCHEMA}, model_text string, raw_hash bigint, id_assigned boolean"
)
SCORED_SCHEMA = (
    f"{_ARTICLE_BASE_SCHEMA}, sentiment_score double, sentiment_label string"
)
REJECTED_SCHEMA = (
    "file_path string, row_no bigint, time_text string, reject_reason string"
)

# Size tasks by row count rather than available cores, so executors added later also get work.
ARTICLES_PER_TASK = 10_000

# An interruption loses at most one checkpoint: this many scores, or a fixed share of a large run.
ARTICLES_PER_CHECKPOINT = 1_000_000
CHECKPOINTS_PER_LARGE_RUN = 20


class IncompleteRunError(RuntimeError):
    """Raised when some articles are still unscored. Rerunning the job retries only those."""


@dataclass(frozen=True)
class ScoringProgress:
    """Progress counts after a scoring run, with the articles' saved `scores` and `failures`."""

    total: int
    done_before: int
    done: int
    remaining: int
    scores: DataFrame = field(repr=False)
    failures: DataFrame = field(repr=False)


def pending_articles(articles: DataFrame, cached_scores: DataFrame) -> DataFrame:
    """Return the articles missing from the score cache, including all those with a null id."""
    scored_ids = cached_scores.select("article_id").distinct()
    return salted_join(articles, scored_ids, ["article_id"], "left_anti").select(
        articles.columns
    )


def _find_stale_articles(
    stored: DataFrame, incoming: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return stored articles whose raw row changed, and those whose generated id now conflicts."""
    join_keys = list(RAW_ROW_KEY)
    with_generated_id = stored.filter("id_assigned").join(
        incoming, join_keys, "left_anti"
    )
    id_conflicts = with_generated_id.join(
        incoming.select("article_id").distinct(), "article_id", "left_semi"
    )
    return stored.join(incoming, join_keys, "left_semi"), id_conflicts


def stage_articles(
    raw_news: DataFrame, run_folder: str, strict: bool = False
) -> DataFrame:
    """Upsert new or changed usable rows, quarantine rejected rows, and return all staged articles.

    Rows without an id get sequential ids in date order, starting after the current maximum. These
    are persisted before scoring, so they are stable across runs unless a source file later uses
    the same id. In that case the generated id is reassigned to avoid an accidental duplicate.
    """
    spark = raw_news.sparkSession
    join_keys = list(RAW_ROW_KEY)
    articles_table = StoredTable(spark, f"{run_folder}/articles", ARTICLE_SCHEMA)
    rejected_table = StoredTable(spark, f"{run_folder}/rejected", REJECTED_SCHEMA)
    stored = articles_table.read()
    raw_news = raw_news.withColumn(
        "raw_hash", F.xxhash64("article_id", "title", "time_text", "content")
    )
    new_or_changed = prepare_articles(
        raw_news.join(stored, [*join_keys, "raw_hash"], "left_anti"), strict
    )
    new_or_changed = new_or_changed.withColumn("id_assigned", F.isnull("article_id"))
    all_ids = raw_news.select("article_id").union(stored.select("article_id"))
    incoming, max_id = run_concurrently(
        spark,
        lambda: materialize(
            new_or_changed.select(*stored.columns, "time_text", "reject_reason")
        ),
        lambda: all_ids.agg(F.max("article_id")).first()[0] or 0,
    )

    def generate_ids(df: DataFrame) -> DataFrame:
        without_ids = df.filter("id_assigned").drop("article_id")
        with_ids = assign_ids(without_ids, ARRIVAL_ORDER, "article_id", max_id + 1)
        return df.filter(~F.col("id_assigned")).unionByName(with_ids)

    def upsert_usable_rows() -> None:
        usable = incoming.filter(is_usable()).select(stored.columns)
        changed, id_conflicts = _find_stale_articles(stored, incoming)
        stale_counts = (
            (changed.count(), id_conflicts.count()) if articles_table.exists() else ()
        )
        if any(stale_counts):
            log.warning(
                "%d articles have changed, and %d lose their assigned id", *stale_counts
            )
            unchanged = stored.join(
                changed.unionByName(id_conflicts), join_keys, "left_anti"
            )
            articles_table.replace(
                unchanged.unionByName(generate_ids(usable.unionByName(id_conflicts)))
            )
        else:
            articles_table.append(generate_ids(usable))

    rejected = incoming.filter(~is_usable()).select(*REJECTED_COLUMNS)
    run_concurrently(
        spark, upsert_usable_rows, lambda: rejected_table.replace(rejected)
    )
    return articles_table.read().select(*ARTICLE_COLUMNS)


def _split_articles(articles: DataFrame, num_chunks: int) -> list[DataFrame]:
    """Hash-partition articles into `num_chunks` similar-sized chunks, backed by separate files."""
    if num_chunks <= 1:
        return [articles] * num_chunks
    spark = articles.sparkSession
    staging_path = make_work_dir_path(spark, "pending-articles")
    chunk_id = F.pmod(F.xxhash64(*RAW_ROW_KEY), F.lit(num_chunks))
    articles.withColumn("portion", chunk_id).hint("rebalance", "portion").write.parquet(
        staging_path, partitionBy="portion"
    )
    staged = spark.read.parquet(staging_path)
    return [
        staged.filter(F.col("portion") == index).drop("portion")
        for index in range(num_chunks)
    ]


def plan_checkpoints(
    num_pending: int, cores: int, articles_per_save: int | None = None
) -> tuple[int, int]:
    """Return the number of checkpoints for `num_pending` articles and the tasks per checkpoint."""
    chunk_size = articles_per_save or max(
        ARTICLES_PER_CHECKPOINT, math.ceil(num_pending / CHECKPOINTS_PER_LARGE_RUN)
    )
    num_checkpoints = math.ceil(num_pending / chunk_size)
    return num_checkpoints, max(
        cores, math.ceil(num_pending / max(num_checkpoints, 1) / ARTICLES_PER_TASK)
    )


def score_resumable(
    articles: DataFrame,
    make_classifier: ClassifierFactory,
    run_folder: str,
    batch_size: int = BATCH_SIZE,
    articles_per_save: int | None = None,
) -> ScoringProgress:
    """Score the articles that have no saved score yet, checkpointing after each chunk.

    Batches on which the classifier fails are recorded and skipped, then retried by the next run.
    Scores saved for an earlier version of an article are ignored.
    """
    spark = articles.sparkSession
    schema = f"{SCORED_SCHEMA}, input_hash bigint, error string"
    attempts_table = StoredTable(spark, f"{run_folder}/attempts", schema)
    succeeded = F.isnull("error")
    join_keys = [*RAW_ROW_KEY, "input_hash"]
    articles = articles.select(
        *ARTICLE_COLUMNS, F.xxhash64(*ARTICLE_COLUMNS).alias("input_hash")
    )

    is_resumed = attempts_table.exists()
    pending = articles.join(
        attempts_table.read().filter(succeeded), join_keys, "left_anti"
    )
    total, num_pending = run_concurrently(spark, articles.count, pending.count)

    num_failed = 0
    make_classifier = cache_per_worker(spark, make_classifier)
    num_checkpoints, num_tasks = plan_checkpoints(
        num_pending, spark.sparkContext.defaultParallelism, articles_per_save
    )
    for chunk in _split_articles(pending, num_checkpoints):
        repartitioned = chunk.repartition(num_tasks, *RAW_ROW_KEY)
        scored = score_articles(
            repartitioned, make_classifier, batch_size, keep_going=True
        )
        num_failed += attempts_table.append(scored).filter(~succeeded).count()

    attempts = (
        attempts_table.read().join(articles, join_keys, "left_semi")
        if is_resumed
        else attempts_table.read()
    )
    progress = ScoringProgress(
        total=total,
        done_before=total - num_pending,
        done=total - num_failed,
        remaining=num_failed,
        scores=attempts.filter(succeeded).drop("input_hash", "error"),
        failures=attempts.filter(~succeeded).select(*RAW_ROW_KEY, "error"),
    )
    log.log(logging.WARNING if num_failed else logging.INFO, "%s", progress)
    return progress


def score_all_or_raise(
    articles: DataFrame, make_classifier: ClassifierFactory, run_folder: str
) -> DataFrame:
    """Score all articles, reusing saved scores. Raise `IncompleteRunError` if any is missing."""
    progress = score_resumable(articles, make_classifier, run_folder)
    if progress.remaining:
        raise IncompleteRunError(f"{progress}; the errors are in {run_folder}/attempts")
    return progress.scores


def score_news(
    raw_news: DataFrame,
    make_classifier: ClassifierFactory,
    run_folder: str,
    strict: bool = False,
) -> DataFrame:
    """Prepare and score raw news, write the score cache, and return all scores of the run.

    Saved scores are reused. The cache is written only after every article has been scored.
    """
    scores = score_all_or_raise(
        stage_articles(raw_news, run_folder, strict), make_classifier, run_folder
    )
    write_scores(scores, f"{run_folder}/cache")
    return scores


def ingest_news(
    warehouse: Warehouse,
    raw_news: DataFrame,
    make_classifier: ClassifierFactory,
    strict: bool = False,
) -> LoadReport:
    """Score raw news and append new headlines, each with a pointer to its source file."""
    scores = score_news(
        raw_news, make_classifier, f"{warehouse.folder}/scoring", strict
    )
    return load_news(
        warehouse, scores, pointer=F.col("file_path"), order_by=ARRIVAL_ORDER
    )


def news_scoring_run(
    spark: SparkSession,
    folder: str,
    make_classifier: ClassifierFactory = letter_count_classifier,
) -> DataFrame:
    """Score every usable raw article. With the default stub classifier this is a dry run."""
    raw_news = Tables(spark, folder).raw_news
    return score_news(raw_news, make_classifier, make_work_dir_path(spark, "scoring"))


def news_scoring_pretrained(
    spark: SparkSession, folder: str, model_folder: str
) -> DataFrame:
    """Score every usable raw article with a pretrained language model."""
    return news_scoring_run(spark, folder, make_pretrained_factory(model_folder))


def raw_news_to_warehouse(
    spark: SparkSession,
    folder: str,
    make_classifier: ClassifierFactory = letter_count_classifier,
) -> DataFrame:
    """Score raw news, load it into a copy of the news table, and return the inserted rows."""
    tables = Tables(spark, folder)
    return ingest_news(
        Warehouse.copy_of(tables), tables.raw_news, make_classifier
    ).inserted
