"""Incremental warehouse refresh and its dry-run report."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from econpulse.operators.relational import filter_period, count_rows_by_key
from econpulse.plans.audits import coverage_aggregates
from econpulse.plans.lake import with_title_key
from econpulse.plans.views import (
    build_monthly_long,
    build_monthly_wide,
    register_temp_view,
    get_view_inputs,
)
from econpulse.schemas import MACRO, NEWS, STORED_SERIES_KEY
from econpulse.session import run_concurrently
from econpulse.settings import STUDY_PERIOD, Period
from econpulse.sources.tables import Tables
from econpulse.warehouse.news_load import load_news, prepare_scores_for_load
from econpulse.warehouse.series_load import (
    SeriesLoadResult,
    filter_accepted_series,
    load_macro,
    summarize_fetched_series,
)
from econpulse.warehouse.store import LoadReport, Warehouse

log = logging.getLogger(__name__)


class RefreshResult(NamedTuple):
    """Both load results, each table's post-load row count and date range, and the monthly views."""

    series: SeriesLoadResult
    news: LoadReport
    coverage: dict[str, Row]
    long_view: DataFrame
    wide_view: DataFrame


def refresh_warehouse(
    warehouse: Warehouse,
    readings: DataFrame,
    scores: DataFrame,
    period: Period = STUDY_PERIOD,
) -> RefreshResult:
    """Load readings and scored news, compute table coverage and register the monthly views.

    Each load is atomic and inserts only missing rows, so the job is safe to rerun after a
    failure at any point.
    """
    series, news = run_concurrently(
        warehouse.spark,
        lambda: load_macro(warehouse, readings, period),
        lambda: load_news(warehouse, scores),
    )
    coverage = {
        MACRO.name: warehouse.macro.agg(*coverage_aggregates("month_date")).first(),
        NEWS.name: warehouse.news.agg(*coverage_aggregates("news_date")).first(),
    }
    log.info("after the refresh: %s", coverage)
    inputs = get_view_inputs(warehouse)
    return RefreshResult(
        series,
        news,
        coverage,
        register_temp_view(build_monthly_long(*inputs), "monthly_long_view"),
        register_temp_view(build_monthly_wide(*inputs), "monthly_region_wide_view"),
    )


def build_load_report(table_name: str, group_counts: DataFrame) -> DataFrame:
    """Aggregate per-group `incoming_rows`, `skipped_rows` and `stored_rows` into a one-row report."""
    incoming, skipped, stored = map(
        F.col, ("incoming_rows", "skipped_rows", "stored_rows")
    )
    metrics = {
        "input_rows": incoming,
        "skipped_rows": skipped,
        "inserted_rows": incoming - skipped,
        "total_rows": stored + incoming - skipped,
    }
    return group_counts.agg(
        F.lit(table_name).alias("table_name"),
        *[
            F.coalesce(F.sum(expr), F.lit(0)).alias(name)
            for name, expr in metrics.items()
        ],
    )


def _count_observations_per_series(series: DataFrame, macro: DataFrame) -> DataFrame:
    stored = macro.groupBy(*STORED_SERIES_KEY).agg(
        F.collect_set("month_date").alias("stored_months"),
        F.count("*").alias("stored_rows"),
    )
    return (
        series.join(stored, list(STORED_SERIES_KEY), "full")
        .select(
            F.array_size("months").alias("incoming_rows"),
            F.array_size(F.array_intersect("months", "stored_months")).alias(
                "skipped_rows"
            ),
            "stored_rows",
        )
        .fillna(0)
    )


def _count_articles_per_headline(scores: DataFrame, title_keys: DataFrame) -> DataFrame:
    headline_counts = count_rows_by_key(
        with_title_key(prepare_scores_for_load(scores)), title_keys, ["title_key"]
    )
    skipped = F.when(F.col("stored_rows") > 0, F.col("incoming_rows")).otherwise(0)
    return headline_counts.withColumn("skipped_rows", skipped)


def load_dry_run_report(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Report how many rows the series and news loads would skip and insert, without writing."""
    tables = Tables(spark, folder)
    readings = filter_period(tables.readings, "obs_date", period)
    series = filter_accepted_series(
        summarize_fetched_series(readings, tables.agencies, tables.indicators)
    )
    macro_report = build_load_report(
        MACRO.name, _count_observations_per_series(series, tables.macro)
    )
    news_report = build_load_report(
        NEWS.name, _count_articles_per_headline(tables.scores, tables.title_keys)
    )
    return macro_report.union(news_report)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the wide monthly view after loading the fetched readings and the score cache."""
    tables = Tables(spark, folder)
    return refresh_warehouse(
        Warehouse.copy_of(tables), tables.readings, tables.scores
    ).wide_view
