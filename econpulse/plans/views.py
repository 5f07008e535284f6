"""Monthly views that join stored observations with news sentiment by month and region."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from econpulse.functions.dates import month_index, month_start
from econpulse.operators.joins import broadcast_if_small, is_broadcastable
from econpulse.operators.relational import RegionFilter, filter_regions
from econpulse.operators.timeseries import add_period_change
from econpulse.schemas import STORED_SERIES_KEY
from econpulse.settings import CONSUMER_PRICES, POLICY_RATE, PRODUCTION, UNEMPLOYMENT
from econpulse.sources.tables import Tables

REGION_COLUMNS = ("region_id", "region_code", "region_name", "region_type")
REGION_MONTH_KEY = ["month_date", "region_id"]

# Maps each indicator code to its (value, month-over-month change) columns in the wide view.
WIDE_COLUMNS = {
    CONSUMER_PRICES: ("cpi_value", "cpi_mom"),
    UNEMPLOYMENT: ("unemployment_rate", "unemployment_rate_mom"),
    POLICY_RATE: ("fed_funds_rate", "fed_funds_rate_mom"),
    PRODUCTION: ("industrial_production_value", "industrial_production_mom"),
}
VALUE_COLUMNS = {code: value_col for code, (value_col, _) in WIDE_COLUMNS.items()}


def with_mom_change(macro: DataFrame) -> DataFrame:
    """Add `indicator_mom`, the difference from the previous stored row in the same series.

    Call this before filtering by date, or the first month in the range gets a null change.
    """
    order_by = ["month_date", "record_id"]
    return add_period_change(
        macro, STORED_SERIES_KEY, order_by, "indicator_value", "indicator_mom"
    )


def enrich_observations(
    macro: DataFrame,
    agencies: DataFrame,
    indicators: DataFrame,
    regions: DataFrame | None = None,
) -> DataFrame:
    """Join indicator, agency and optional region attributes, dropping unmatched rows.

    Observations have no region column, so the region comes from the agency.
    """
    if regions is not None:
        agencies = agencies.join(regions.select(*REGION_COLUMNS), "region_id")
    return macro.join(indicators, "indicator_id").join(agencies, "agency_id")


def enrich_changes(
    changes: DataFrame,
    agencies: DataFrame,
    indicators: DataFrame,
    regions: DataFrame | None = None,
) -> DataFrame:
    """Apply `enrich_observations` to rows partitioned and sorted by series by `with_mom_change`.

    Lookup tables too large to broadcast are joined to the distinct series keys, and the result is
    joined back on the series key. This avoids reshuffling the observations and prevents any agency
    or indicator from becoming a hot key.
    """
    if is_broadcastable(agencies) and is_broadcastable(indicators):
        return enrich_observations(changes, agencies, indicators, regions)
    series_keys = changes.select(*STORED_SERIES_KEY).distinct()
    enriched_series = enrich_observations(series_keys, agencies, indicators, regions)
    return changes.join(enriched_series, list(STORED_SERIES_KEY))


def get_indicator_observations(tables: Tables, *codes: str) -> DataFrame:
    """Return the given indicators' stored observations with their code, agency and region id."""
    indicator_lookup = tables.indicators.select("indicator_id", "indicator_code")
    selected_indicators = broadcast_if_small(
        indicator_lookup.filter(F.col("indicator_code").isin(*codes))
    )
    return enrich_observations(tables.macro, tables.agencies, selected_indicators)


def filter_observations_by_region(
    macro: DataFrame, agencies: DataFrame, regions: RegionFilter
) -> DataFrame:
    """Keep observations from agencies in the given regions.

    Each series is kept or dropped in full, so month-over-month changes are unaffected.
    """
    agency_ids = broadcast_if_small(
        filter_regions(agencies, regions).select("agency_id")
    )
    return macro.join(agency_ids, "agency_id", "left_semi")


def monthly_sentiment(news: DataFrame) -> DataFrame:
    """Average sentiment per month and region with articles; null if none of them has a score."""
    return (
        news.filter(F.isnotnull("region_id"))
        .groupBy(month_start("news_date").alias("month_date"), "region_id")
        .agg(F.avg("sentiment_score").alias("avg_monthly_sentiment"))
    )


def build_monthly_long(
    news: DataFrame,
    macro: DataFrame,
    agencies: DataFrame,
    regions: DataFrame,
    indicators: DataFrame,
) -> DataFrame:
    """Build the long view: one row per observation that has news in its month and region."""
    return (
        enrich_changes(with_mom_change(macro), agencies, indicators, regions)
        .join(broadcast_if_small(monthly_sentiment(news)), REGION_MONTH_KEY)
        .select(
            "month_date",
            F.col("record_id").alias("macro_record_id"),
            "agency_id",
            "agency_code",
            "agency_name",
            *REGION_COLUMNS,
            "indicator_id",
            "indicator_code",
            "indicator_name",
            "unit",
            "avg_monthly_sentiment",
            "indicator_value",
            "indicator_mom",
        )
    )


def build_wide_from_changes(
    news: DataFrame,
    changes: DataFrame,
    agencies: DataFrame,
    regions: DataFrame,
    indicators: DataFrame,
    columns: Mapping[str, tuple[str, str]] = WIDE_COLUMNS,
) -> DataFrame:
    """Build the wide view from observations that already have `indicator_mom`.

    Observations and news are both aggregated by month and region before the join, so the
    dominant region does not skew it.
    """
    pivot_aggs = [
        F.max(F.when(F.col("indicator_code") == code, F.col(source_col))).alias(
            output_col
        )
        for code, output_cols in columns.items()
        for source_col, output_col in zip(
            ("indicator_value", "indicator_mom"), output_cols
        )
    ]
    return (
        enrich_changes(changes, agencies, indicators)
        .groupBy(REGION_MONTH_KEY)
        .agg(*pivot_aggs)
        .join(monthly_sentiment(news), REGION_MONTH_KEY, "left")
        .join(regions, "region_id")
        .select(
            "month_date",
            *REGION_COLUMNS,
            "avg_monthly_sentiment",
            *[
                output_col
                for output_cols in columns.values()
                for output_col in output_cols
            ],
        )
    )


def build_monthly_wide(
    news: DataFrame,
    macro: DataFrame,
    agencies: DataFrame,
    regions: DataFrame,
    indicators: DataFrame,
    columns: Mapping[str, tuple[str, str]] = WIDE_COLUMNS,
) -> DataFrame:
    """Build the wide view: sentiment, values and changes per month and region with observations.

    When agencies share a region, the maximum value and the maximum change are computed
    independently, so the two may come from different agencies.
    """
    return build_wide_from_changes(
        news, with_mom_change(macro), agencies, regions, indicators, columns
    )


def get_view_inputs(tables: Tables) -> tuple[DataFrame, ...]:
    """Return the five input DataFrames for `build_monthly_wide` and `build_monthly_long`."""
    return tables.news, tables.macro, tables.agencies, tables.regions, tables.indicators


def register_temp_view(view: DataFrame, name: str) -> DataFrame:
    """Register `view` as the temporary view `name`, pinned to the files it currently reads.

    For views that reflect later warehouse writes, see `warehouse.catalog`.
    """
    view.createOrReplaceTempView(name)
    return view


def monthly_region_wide_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four headline indicators, their changes and sentiment per month and region."""
    view = build_monthly_wide(*get_view_inputs(Tables(spark, folder)))
    return register_temp_view(view, "monthly_region_wide_view")


def monthly_long_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return each observation that has news in its month and region, with the mean sentiment."""
    return register_temp_view(
        build_monthly_long(*get_view_inputs(Tables(spark, folder))), "monthly_long_view"
    )


def enriched_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each observation with its agency, region, indicator and change, regardless of news."""
    tables = Tables(spark, folder)
    changes = with_mom_change(tables.macro)
    return enrich_changes(
        changes, tables.agencies, tables.indicators, tables.regions
    ).select(
        "record_id",
        "month_date",
        "agency_code",
        "agency_name",
        "region_code",
        "region_name",
        "indicator_code",
        "indicator_name",
        "unit",
        "indicator_value",
        "previous_month",
        "indicator_mom",
    )


def series_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report gaps in stored series, where the month-over-month change spans several months."""
    missing_months = month_index("month_date") - month_index("previous_month") - 1
    return (
        with_mom_change(Tables(spark, folder).macro)
        .filter(missing_months > 0)
        .select(
            *STORED_SERIES_KEY,
            "previous_month",
            "month_date",
            missing_months.alias("missing_months"),
            F.col("indicator_mom").alias("bridged_change"),
        )
    )
