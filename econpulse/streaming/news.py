"""Streaming jobs that score, load and aggregate incoming news."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from econpulse.functions.dates import month_start
from econpulse.operators.joins import prefilter_keys_by_batch
from econpulse.operators.relational import first_per_key
from econpulse.plans.lake import is_usable, prepare_articles, with_title_key
from econpulse.plans.views import REGION_MONTH_KEY
from econpulse.schemas import NEWS, RAW_NEWS, RAW_ROW_KEY, SCORES
from econpulse.scoring.classifiers import ClassifierFactory, letter_count_classifier
from econpulse.scoring.inference import score_articles
from econpulse.scoring.runs import (
    ARTICLE_COLUMNS,
    REJECTED_COLUMNS,
    REJECTED_SCHEMA,
    SCORED_SCHEMA,
)
from econpulse.session import materialize, cache_per_worker, make_work_dir_path
from econpulse.sources.stored import KeyedTable, StoredTable
from econpulse.sources.tables import Tables
from econpulse.streaming.job import StreamJob
from econpulse.warehouse.news_load import ID_SORT_COLUMNS, prepare_scores_for_load

_HEADLINE_SCHEMA = "title_key string, news_date date, title string, sentiment_score double, sentiment_label string"
_SENTIMENT_SCHEMA = (
    "month_date date, region_id bigint, article_count bigint, scored_count bigint, "
    "avg_monthly_sentiment double"
)


def build_scoring_job(
    raw_news: DataFrame, classifier_factory: ClassifierFactory, job_folder: str
) -> StreamJob:
    """Build a job that appends usable articles' scores to `scores` and other rows to `rejected`."""
    scores_table = StoredTable(
        raw_news.sparkSession, f"{job_folder}/scores", SCORED_SCHEMA
    )
    rejected_table = StoredTable(
        raw_news.sparkSession, f"{job_folder}/rejected", REJECTED_SCHEMA
    )
    classifier_factory = cache_per_worker(raw_news.sparkSession, classifier_factory)

    def score_batch(batch: DataFrame, label: str) -> None:
        rejected_table.append(
            batch.filter(~is_usable()).select(*REJECTED_COLUMNS), label
        )
        # A batch is often a single file, so repartition to run inference on all executors.
        articles = (
            batch.filter(is_usable()).select(*ARTICLE_COLUMNS).repartition(*RAW_ROW_KEY)
        )
        scores_table.append(score_articles(articles, classifier_factory), label)

    return StreamJob(
        prepare_articles(raw_news), score_batch, scores_table.read, job_folder
    )


def build_new_headlines_job(
    scores: DataFrame, title_keys: DataFrame, job_folder: str
) -> StreamJob:
    """Build a job that appends one article per headline not in `title_keys` or an earlier batch.

    Deduplication state never expires, so the output table is used instead of a state store. Each
    batch is deduplicated by headline first to avoid skew from recurring headlines. Existing keys
    are computed once per run, and a small batch shuffles only the keys it contains.
    """
    table = StoredTable(
        scores.sparkSession, f"{job_folder}/headlines", _HEADLINE_SCHEMA
    )
    get_existing_keys = cache(lambda: materialize(title_keys.distinct()))

    def append_new_headlines(batch: DataFrame, label: str) -> None:
        new_headlines = (
            first_per_key(batch, ["title_key"], ID_SORT_COLUMNS)
            .join(
                prefilter_keys_by_batch(get_existing_keys(), batch, ["title_key"]),
                "title_key",
                "left_anti",
            )
            .join(
                prefilter_keys_by_batch(table.read(), batch, ["title_key"]),
                "title_key",
                "left_anti",
            )
        )
        table.append(new_headlines, label)

    articles = with_title_key(prepare_scores_for_load(scores)).select(
        "title_key", *ID_SORT_COLUMNS
    )
    return StreamJob(articles, append_new_headlines, table.read, job_folder)


def monthly_sentiment_job(news: DataFrame, job_folder: str) -> StreamJob:
    """Build a job that upserts article counts and mean score per month and region (null included)."""
    table = KeyedTable(
        news.sparkSession, f"{job_folder}/monthly", _SENTIMENT_SCHEMA, REGION_MONTH_KEY
    )
    monthly = news.groupBy(
        month_start("news_date").alias("month_date"), "region_id"
    ).agg(
        F.count("*").alias("article_count"),
        F.count("sentiment_score").alias("scored_count"),
        F.avg("sentiment_score").alias("avg_monthly_sentiment"),
    )
    return StreamJob(
        monthly, lambda batch, _: table.upsert(batch), table.read, job_folder, "update"
    )


def stream_news_scoring(
    spark: SparkSession,
    folder: str,
    classifier_factory: ClassifierFactory = letter_count_classifier,
) -> DataFrame:
    """Score every usable raw article exactly once, including late arrivals."""
    raw_news = Tables(spark, folder).stream_table(RAW_NEWS)
    return build_scoring_job(
        raw_news, classifier_factory, make_work_dir_path(spark, "news-scoring")
    ).catch_up()


def stream_news_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return one scored article for each headline not yet in the warehouse."""
    tables = Tables(spark, folder)
    job_folder = make_work_dir_path(spark, "news-load")
    return build_new_headlines_job(
        tables.stream_table(SCORES), tables.title_keys, job_folder
    ).catch_up()


def stream_monthly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute article counts and mean sentiment per month and region."""
    news = Tables(spark, folder).stream_table(NEWS)
    return monthly_sentiment_job(
        news, make_work_dir_path(spark, "monthly-sentiment")
    ).catch_up()
