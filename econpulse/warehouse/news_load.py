"""Load scored articles into the news table, skipping headlines that already exist."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from econpulse.functions.text import cut
from econpulse.operators.joins import salted_join
from econpulse.operators.relational import drop_incomplete, count_rows_by_key
from econpulse.plans.lake import get_stored_title_keys, with_title_key
from econpulse.schemas import (
    MAX_LABEL_LENGTH,
    NEWS,
    MAX_POINTER_LENGTH,
    MAX_TITLE_LENGTH,
)
from econpulse.session import materialize
from econpulse.settings import (
    DEFAULT_NEWS_FILE,
    FALLBACK_REGION_ID,
    NEWS_REGION_CODE,
    NEWS_SOURCE,
)
from econpulse.sources.tables import Tables
from econpulse.warehouse.store import LoadReport, Warehouse

ID_SORT_COLUMNS = ("news_date", "title", "sentiment_score", "sentiment_label")


def prepare_scores_for_load(scores: DataFrame) -> DataFrame:
    """Drop articles without a date or title, and truncate titles and labels to their length limits."""
    return drop_incomplete(scores, ["news_date", "title"]).withColumns(
        {
            "title": cut("title", MAX_TITLE_LENGTH),
            "sentiment_label": cut("sentiment_label", MAX_LABEL_LENGTH),
        }
    )


def to_news_schema(
    scores: DataFrame, source_name: str, region_id: int, pointer: str | Column
) -> DataFrame:
    """Map scored articles to the news table schema, dropping the provider's article id."""
    metadata_columns = {
        "source_name": F.lit(source_name),
        "region_id": F.lit(region_id).cast("bigint"),
        "lake_pointer_url": cut(F.lit(pointer), MAX_POINTER_LENGTH),
    }
    return (
        prepare_scores_for_load(scores).drop("article_id").withColumns(metadata_columns)
    )


def filter_new_articles(incoming: DataFrame, title_keys: DataFrame) -> DataFrame:
    """Return articles whose `title_key` is not stored for any date, keeping in-batch duplicates."""
    new_articles = salted_join(
        incoming,
        get_stored_title_keys(title_keys, incoming),
        ["title_key"],
        "left_anti",
    )
    return new_articles.select(incoming.columns)


def get_region_id(regions: DataFrame, region_code: str) -> int:
    """Return the id for a region code, or `FALLBACK_REGION_ID` if the code is unknown."""
    matches = (
        regions.filter(F.col("region_code") == region_code).orderBy("region_id").take(1)
    )
    return matches[0]["region_id"] if matches else FALLBACK_REGION_ID


def load_news(
    warehouse: Warehouse,
    scores: DataFrame,
    source_name: str = NEWS_SOURCE,
    region_code: str = NEWS_REGION_CODE,
    pointer: str | Column = DEFAULT_NEWS_FILE,
    order_by: Sequence[str] = ID_SORT_COLUMNS,
) -> LoadReport:
    """Append scored articles with new headlines, adding their source, region and file path."""
    region_id = get_region_id(warehouse.regions, region_code)
    incoming = materialize(
        with_title_key(to_news_schema(scores, source_name, region_id, pointer))
    )
    new_articles = filter_new_articles(incoming, warehouse.title_keys)
    return warehouse.insert(NEWS, new_articles, order_by, offered=incoming)


def find_wrongly_skipped_headlines(scores: DataFrame, news: DataFrame) -> DataFrame:
    """Return headlines for which the load skips an article that is only stored under other dates.

    `news` must contain the `title_key` and `news_date` of the stored articles.
    """
    daily_counts = count_rows_by_key(
        with_title_key(prepare_scores_for_load(scores)),
        news,
        ["title_key", "news_date"],
    )
    is_new_date = F.col("stored_rows") == 0
    return (
        daily_counts.groupBy("title_key")
        .agg(
            F.sum("stored_rows").alias("stored_rows"),
            F.sum("incoming_rows").alias("skipped_rows"),
            F.sum(F.when(is_new_date, F.col("incoming_rows"))).alias("lost_rows"),
            F.min(F.when(is_new_date, F.col("news_date"))).alias("first_lost"),
            F.max(F.when(is_new_date, F.col("news_date"))).alias("last_lost"),
        )
        .filter((F.col("stored_rows") > 0) & (F.col("lost_rows") > 0))
    )


def scored_news_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the score cache into a working copy and return the inserted articles."""
    tables = Tables(spark, folder)
    return load_news(Warehouse.copy_of(tables), tables.scores).inserted


def headline_skip_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return recurring headlines whose new articles are dropped because the load ignores dates."""
    tables = Tables(spark, folder)
    return find_wrongly_skipped_headlines(
        tables.scores, tables.read_table(NEWS, ["title_key", "news_date"])
    )
