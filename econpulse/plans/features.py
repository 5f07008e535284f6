"""Build monthly panels, growth features and the research dataset from fetched readings."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from econpulse.functions.dates import month_start
from econpulse.operators.joins import broadcast_if_small
from econpulse.operators.relational import drop_incomplete, filter_period, split_by_sign
from econpulse.operators.statistics import describe_series
from econpulse.operators.timeseries import (
    pivot_series,
    forward_fill,
    fill_missing_months,
    percent_change,
    reading_sort_key,
    aggregate_readings,
    resample_monthly,
    aggregate_state_runs,
    unpivot_series,
)
from econpulse.schemas import FETCHED_SERIES_KEY
from econpulse.session import make_work_dir_path
from econpulse.settings import (
    CONSUMER_PRICES,
    POLICY_RATE,
    PRODUCTION,
    RESEARCH_CUTOFF,
    STUDY_PERIOD,
    UNEMPLOYMENT,
    Period,
)
from econpulse.sources.csv_exports import export_csv
from econpulse.sources.tables import Tables

log = logging.getLogger(__name__)

AGENCY_KEY = ["agency_code"]
PANEL_COLUMNS = {
    CONSUMER_PRICES: "cpi",
    UNEMPLOYMENT: "unemployment_rate",
    POLICY_RATE: "fed_funds_rate",
    PRODUCTION: "industrial_production",
}

# Maps each growth feature to its source panel column and lag in months.
GROWTH_FEATURES = {
    "inflation_mom": ("cpi", 1),
    "inflation_yoy": ("cpi", 12),
    "ip_mom": ("industrial_production", 1),
}
FEATURES = (*PANEL_COLUMNS.values(), *GROWTH_FEATURES)


def build_headline_panel(
    readings: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Pivot the four headline series to their latest value per agency and month with readings."""
    headline_readings = (
        filter_period(readings, "obs_date", period)
        .filter(F.col("indicator_code").isin(*PANEL_COLUMNS))
        .withColumn("month_date", month_start("obs_date"))
    )
    panel = aggregate_readings(
        headline_readings,
        AGENCY_KEY,
        lambda df: pivot_series(df, AGENCY_KEY, PANEL_COLUMNS, reading_sort_key()),
    )
    return panel.withColumns(
        {name: F.col(name)["obs_value"] for name in PANEL_COLUMNS.values()}
    )


def compute_macro_features(
    panel: DataFrame, keys: Sequence[str] = AGENCY_KEY
) -> DataFrame:
    """Add inflation and production growth, then drop months missing any of the seven features."""
    growth_cols = {
        name: percent_change(source_col, keys, lag_months)
        for name, (source_col, lag_months) in GROWTH_FEATURES.items()
    }
    return drop_incomplete(panel.withColumns(growth_cols), FEATURES)


def aggregate_sentiment_volume(
    scores: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the monthly mean and count of sentiment scores, excluding undated articles.

    The count is 0 for a month whose scores are all null.
    """
    return (
        drop_incomplete(scores, ["news_date"])
        .groupBy(*keys, month_start("news_date").alias("month_date"))
        .agg(
            F.avg("sentiment_score").alias("news_sentiment"),
            F.count("sentiment_score").alias("article_count"),
        )
    )


def research_dataset(
    features: DataFrame,
    sentiment_volume: DataFrame,
    keys: Sequence[str] = (),
    cutoff: date | None = None,
) -> DataFrame:
    """Left join features to monthly sentiment and article counts, up to an optional cutoff.

    Months without news get nulls rather than zeros.
    """
    if cutoff is not None:
        features = features.filter(F.col("month_date") <= cutoff)
    joined_df = features.join(
        broadcast_if_small(sentiment_volume), [*keys, "month_date"], "left"
    )
    return joined_df.select(*features.columns, "news_sentiment", "article_count")


def _sentiment_coverage_aggregates(cutoff: date) -> list[Column]:
    within_cutoff = F.col("month_date") <= cutoff
    return [
        F.count("*").alias("feature_months"),
        F.count(F.when(within_cutoff, F.col("news_sentiment"))).alias(
            "months_with_sentiment"
        ),
        F.count(F.when(within_cutoff & F.isnull("news_sentiment"), 1)).alias(
            "months_without_sentiment"
        ),
        F.min(F.when(within_cutoff, F.col("month_date"))).alias("first_month"),
        F.max(F.when(within_cutoff, F.col("month_date"))).alias("last_month"),
    ]


def compute_sentiment_coverage(
    dataset: DataFrame, keys: Sequence[str], cutoff: date
) -> DataFrame:
    """Count a research dataset's months, and those up to the cutoff with and without sentiment."""
    return dataset.groupBy(*keys).agg(*_sentiment_coverage_aggregates(cutoff))


def monthly_series_panel(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Resample each agency's headline series from any frequency to a continuous monthly calendar."""
    return fill_missing_months(
        build_headline_panel(Tables(spark, folder).readings, period), AGENCY_KEY
    )


def series_percent_change(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute MoM and YoY percent change per fetched series, with and without forward filling."""
    readings = filter_period(Tables(spark, folder).readings, "obs_date", period)
    monthly_df = resample_monthly(
        drop_incomplete(readings, ["obs_value"]), FETCHED_SERIES_KEY
    )
    pct_change = partial(percent_change, keys=FETCHED_SERIES_KEY, unbroken=True)
    return (
        fill_missing_months(monthly_df.drop("obs_date"), FETCHED_SERIES_KEY)
        .withColumn("filled_value", forward_fill("month_value", FETCHED_SERIES_KEY))
        .select(
            *FETCHED_SERIES_KEY,
            "month_date",
            "month_value",
            pct_change("month_value", months=1).alias("mom_pct"),
            pct_change("month_value", months=12).alias("yoy_pct"),
            "filled_value",
            pct_change("filled_value", months=1).alias("mom_pct_filled"),
            pct_change("filled_value", months=12).alias("yoy_pct_filled"),
        )
    )


def macro_feature_table(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Build monthly features per agency. The first 12 months lack a YoY baseline and are dropped."""
    return compute_macro_features(
        build_headline_panel(Tables(spark, folder).readings, period)
    )


def feature_summary_statistics(
    spark: SparkSession, folder: str, decimals: int | None = None
) -> DataFrame:
    """Compute summary statistics per agency and feature. Use `decimals=3` to round for display."""
    return describe_series(
        macro_feature_table(spark, folder), FEATURES, AGENCY_KEY, decimals
    )


def pooled_feature_statistics(
    spark: SparkSession, folder: str, decimals: int | None = None
) -> DataFrame:
    """Compute feature statistics across all agencies, as a baseline for per-agency comparisons."""
    return describe_series(
        macro_feature_table(spark, folder), FEATURES, decimals=decimals
    )


def feature_sign_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find consecutive-month runs of inflation or deflation, and of growth or contraction."""
    features = macro_feature_table(spark, folder)
    measures = unpivot_series(
        features,
        [*AGENCY_KEY, "month_date"],
        ["inflation_yoy", "ip_mom"],
        "measure",
        "value",
    )
    keys = [*AGENCY_KEY, "measure"]
    return aggregate_state_runs(
        split_by_sign(measures, "value"),
        keys,
        "value_sign",
        F.avg("value").alias("mean_value"),
    ).select(
        *keys, "first_month", "last_month", "value_sign", "month_count", "mean_value"
    )


def monthly_sentiment_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean sentiment, its sign and the score count for each month in the score cache."""
    sentiment_volume = aggregate_sentiment_volume(Tables(spark, folder).scores)
    return split_by_sign(sentiment_volume, "news_sentiment", "sentiment_sign")


def sentiment_coverage(
    spark: SparkSession, folder: str, cutoff: date = RESEARCH_CUTOFF
) -> DataFrame:
    """Report the sentiment coverage and date range of the research dataset for each agency."""
    sentiment_volume = aggregate_sentiment_volume(Tables(spark, folder).scores)
    dataset = research_dataset(macro_feature_table(spark, folder), sentiment_volume)
    return compute_sentiment_coverage(dataset, AGENCY_KEY, cutoff)


def research_dataset_export(
    spark: SparkSession,
    folder: str,
    path: str | None = None,
    cutoff: date = RESEARCH_CUTOFF,
) -> DataFrame:
    """Export the research dataset as CSV, sorted by month within each agency, and read it back."""
    path = path or make_work_dir_path(spark, "research-dataset")
    sentiment_volume = aggregate_sentiment_volume(Tables(spark, folder).scores)
    dataset = research_dataset(
        macro_feature_table(spark, folder), sentiment_volume, cutoff=cutoff
    )
    sorted_df = dataset.repartition(*AGENCY_KEY).sortWithinPartitions(
        *AGENCY_KEY, "month_date"
    )
    write_metrics = Observation()
    exported_df = export_csv(
        sorted_df.observe(write_metrics, *_sentiment_coverage_aggregates(cutoff)), path
    )
    log.info("research dataset %s: %s", path, write_metrics.get)
    return exported_df
