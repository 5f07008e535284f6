"""Single-pass profiling of the large tables using rollups and mergeable sketches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from econpulse.functions.dates import month_start
from econpulse.functions.text import normalize_title
from econpulse.operators.relational import drop_incomplete
from econpulse.operators.statistics import QUARTILES
from econpulse.schemas import READINGS
from econpulse.settings import SENTIMENT_LABELS
from econpulse.sources.tables import Tables

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# Tracking this many headlines bounds each count's error to 0.03% of all rows. A 0.15% threshold
# therefore reports every headline with a true share of at least 0.2% and none below 0.1%.
MAX_TRACKED_HEADLINES = 10_000
MIN_RECURRING_SHARE = 0.0015
MAX_RECURRING_HEADLINES = 1_000
SKETCHES_PER_MERGE = 1_000


def _approx_quantiles(value_col: str, quantiles: Mapping[str, float]) -> list[Column]:
    estimates = F.percentile_approx(
        value_col, list(quantiles.values()), QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def _rollup_depth(num_keys: int) -> Column:
    """Return the number of rollup keys that a row is grouped by."""
    return (num_keys - F.bit_count(F.grouping_id())).alias("depth")


def _get_keyed_headlines(news: DataFrame) -> DataFrame:
    return news.withColumn("title_key", normalize_title("title")).filter(
        F.col("title_key") != ""
    )


def sentiment_label_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up article counts, label counts and mean sentiment by region, year and source.

    Subtotals are computed from pre-aggregated groups, so each article is aggregated only once.
    """
    keys = ("region_id", "news_year", "source_name")
    count_exprs = {"article_count": F.count("*")} | {
        f"{label}_count": F.count_if(F.col("sentiment_label") == label)
        for label in SENTIMENT_LABELS
    }
    preaggregated = (
        Tables(spark, folder)
        .news.withColumn("news_year", F.year("news_date"))
        .groupBy(*keys)
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.sum("sentiment_score").alias("score_sum"),
            F.count("sentiment_score").alias("scored_count"),
        )
    )
    return (
        preaggregated.rollup(*keys)
        .agg(
            _rollup_depth(len(keys)),
            *[F.sum(name).alias(name) for name in count_exprs],
            F.try_divide(F.sum("score_sum"), F.sum("scored_count")).alias(
                "avg_sentiment"
            ),
        )
        .select("depth", *keys, *count_exprs, "avg_sentiment")
    )


def approx_indicator_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each indicator's fetched values: exact count and range, approximate quartiles."""
    return (
        Tables(spark, folder)
        .read_table(READINGS, complete=["obs_value"])
        .groupBy("indicator_code")
        .agg(
            F.count("*").alias("value_count"),
            F.min("obs_value").alias("min_value"),
            *_approx_quantiles("obs_value", QUARTILES),
            F.max("obs_value").alias("max_value"),
        )
    )


def approx_sentiment_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact mean and approximate p10, p50 and p90 of sentiment per month and region."""
    return (
        drop_incomplete(Tables(spark, folder).news, ["region_id", "sentiment_score"])
        .groupBy(month_start("news_date").alias("month_date"), "region_id")
        .agg(
            F.count("*").alias("scored_count"),
            F.avg("sentiment_score").alias("avg_sentiment"),
            *_approx_quantiles("sentiment_score", {"p10": 0.1, "p50": 0.5, "p90": 0.9}),
        )
    )


def approx_distinct_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct headline count per source and year, per source, and overall.

    Totals union their groups' HyperLogLog sketches, so a recurring headline counts once per total.
    """
    keys = ("source_name", "news_year")
    preaggregated = (
        _get_keyed_headlines(Tables(spark, folder).news)
        .groupBy("source_name", F.year("news_date").alias("news_year"))
        .agg(
            F.count("*").alias("article_count"),
            F.hll_sketch_agg("title_key", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        preaggregated.rollup(*keys)
        .agg(
            _rollup_depth(len(keys)),
            F.sum("article_count").alias("article_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                "distinct_headlines"
            ),
        )
        .select("depth", *keys, "article_count", "distinct_headlines")
    )


def approx_recurring_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent headlines, whose later articles the news load skips as duplicates.

    Titles are not shuffled: each task emits one fixed-size frequent-items sketch. The sketches
    are merged in two levels, so no task receives more than about a thousand of them.
    """
    sketches = (
        _get_keyed_headlines(Tables(spark, folder).news)
        .withColumn("merge_group", F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE))
        .groupBy("merge_group")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(title_key, {MAX_TRACKED_HEADLINES})"
            ).alias("sketch"),
            F.count("*").alias("total_rows"),
        )
    )
    merge_expr = f"approx_top_k_combine(sketch, {MAX_TRACKED_HEADLINES})"
    return (
        # Use a grouping key so empty input gives an empty result; merging zero sketches fails.
        sketches.groupBy(F.col("total_rows") > 0)
        .agg(
            F.expr(
                f"approx_top_k_estimate({merge_expr}, {MAX_RECURRING_HEADLINES})"
            ).alias("frequent"),
            F.sum("total_rows").alias("total_rows"),
        )
        .select(
            F.inline("frequent").alias("title_key", "estimated_count"), "total_rows"
        )
        .filter(F.col("estimated_count") >= MIN_RECURRING_SHARE * F.col("total_rows"))
    )
