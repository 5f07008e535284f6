"""Load fetched readings into the monthly table, either append-only or as an upsert."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from econpulse.functions.dates import month_start
from econpulse.operators.joins import (
    prefilter_by_batch,
    prefilter_keys_by_batch,
    allow_skew_split,
)
from econpulse.operators.ordering import assign_ids
from econpulse.operators.relational import Lookup, drop_incomplete, filter_period
from econpulse.operators.timeseries import reading_sort_key, resample_monthly
from econpulse.schemas import (
    FETCHED_SERIES_KEY,
    MACRO,
    OBSERVATION_KEY,
    STORED_SERIES_KEY,
)
from econpulse.session import run_concurrently, materialize
from econpulse.settings import STUDY_PERIOD, Period
from econpulse.sources.tables import Tables
from econpulse.warehouse.store import LoadReport, Warehouse

ID_SORT_COLUMNS = (*STORED_SERIES_KEY, "month_date")


class SeriesLoadResult(NamedTuple):
    """The `report` of a series load and all rejected agencies (`refused`)."""

    report: LoadReport
    refused: DataFrame


def _join_lookup_ids(
    df: DataFrame, agencies: DataFrame, indicators: DataFrame
) -> DataFrame:
    df = df.join(
        Lookup(agencies, "agency_code", "agency_id").ids(), "agency_code", "left"
    )
    indicator_ids = Lookup(indicators, "indicator_code", "indicator_id").ids()
    return df.join(indicator_ids, "indicator_code", "left")


def summarize_fetched_series(
    readings: DataFrame, agencies: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Return each fetched series' reading count, `months` with a value, and ids (null if unknown)."""
    valid_month = F.when(reading_sort_key().isNotNull(), month_start("obs_date"))
    series = readings.groupBy(*FETCHED_SERIES_KEY).agg(
        F.count("*").alias("reading_count"), F.collect_set(valid_month).alias("months")
    )
    return _join_lookup_ids(series, agencies, indicators)


def find_rejected_agencies(series: DataFrame) -> DataFrame:
    """Return agencies that are unknown or sent an unknown indicator. None of their data is loaded."""
    unknown_code = F.when(F.isnull("indicator_id"), F.col("indicator_code"))
    return (
        series.groupBy("agency_code")
        .agg(
            F.bool_and(F.isnotnull("agency_id")).alias("agency_known"),
            F.sort_array(F.collect_set(unknown_code)).alias("unknown_indicators"),
            F.sum("reading_count").alias("blocked_rows"),
        )
        .filter(~F.col("agency_known") | (F.size("unknown_indicators") > 0))
    )


def filter_accepted_series(series: DataFrame) -> DataFrame:
    """Filter out all series that belong to a rejected agency."""
    unresolved = series.filter(F.isnull("agency_id") | F.isnull("indicator_id"))
    rejected = allow_skew_split(unresolved.select("agency_code").distinct())
    return series.join(rejected, "agency_code", "left_anti")


def filter_new_observations(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return observations with a new (month, agency, indicator) key. Stored nulls count as existing."""
    stored_keys = prefilter_keys_by_batch(existing, incoming, OBSERVATION_KEY)
    return incoming.join(stored_keys, list(OBSERVATION_KEY), "left_anti").select(
        incoming.columns
    )


def _prepare_load(
    warehouse: Warehouse, readings: DataFrame, period: Period
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the incoming observations, the rejected agencies and stored rows for the same years."""
    readings = filter_period(readings, "obs_date", period)
    monthly = resample_monthly(readings, FETCHED_SERIES_KEY, reading_count=F.count("*"))
    monthly = _join_lookup_ids(monthly, warehouse.agencies, warehouse.indicators)
    monthly = materialize(monthly.drop("obs_date"))
    rejected, stored = run_concurrently(
        warehouse.spark,
        lambda: warehouse.record_refused("agencies", find_rejected_agencies(monthly)),
        lambda: warehouse.in_years_of(MACRO, monthly),
    )
    accepted = drop_incomplete(monthly, ["month_value"]).join(
        rejected, "agency_code", "left_anti"
    )
    incoming = accepted.select(
        *OBSERVATION_KEY, F.col("month_value").alias("indicator_value")
    )
    return incoming, rejected, stored


def load_macro(
    warehouse: Warehouse, readings: DataFrame, period: Period = STUDY_PERIOD
) -> SeriesLoadResult:
    """Append the monthly values that are not stored yet. Existing rows are never updated.

    The scan of the target table is pruned to the years that the readings cover.
    """
    (incoming, rejected, stored), _ = run_concurrently(
        warehouse.spark,
        lambda: _prepare_load(warehouse, readings, period),
        lambda: warehouse.take_over(MACRO),
    )
    new_rows = filter_new_observations(incoming, stored)
    return SeriesLoadResult(
        warehouse.insert(MACRO, new_rows, ID_SORT_COLUMNS, offered=incoming), rejected
    )


def merge_macro(
    warehouse: Warehouse, readings: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Atomically upsert monthly values, inserting new ones and updating revised ones.

    Only the years that the readings cover are read, and only changed years are rewritten. Returns
    the whole table with each row's `previous_value` and `merge_action`.
    """
    snapshot, (incoming, _, stored) = warehouse.macro, _prepare_load(
        warehouse, readings, period
    )
    stored = prefilter_by_batch(stored, incoming, OBSERVATION_KEY)
    stored = stored.withColumnRenamed("indicator_value", "previous_value")
    is_changed = ~F.col("indicator_value").eqNullSafe(F.col("previous_value"))
    action = F.when(F.isnull("record_id"), "inserted").otherwise("updated")
    changed = incoming.join(stored, list(OBSERVATION_KEY), "left").filter(is_changed)
    changed = materialize(changed.withColumn("merge_action", action))
    if not changed.isEmpty():
        _, first_id = warehouse.size_and_next_id(MACRO)
        new_rows = changed.filter(F.isnull("record_id")).drop("record_id")
        inserted = assign_ids(new_rows, ID_SORT_COLUMNS, "record_id", first_id)
        changed = drop_incomplete(changed, ["record_id"]).unionByName(inserted)
        warehouse.update_table(MACRO, changed)
    unchanged = snapshot.join(
        changed.select("record_id"), "record_id", "left_anti"
    ).withColumns(
        {"previous_value": F.col("indicator_value"), "merge_action": F.lit("unchanged")}
    )
    return unchanged.unionByName(changed)


def unknown_series_codes(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the agencies that the series load would reject, with the codes to register first."""
    tables = Tables(spark, folder)
    readings = filter_period(tables.readings, "obs_date", period)
    return find_rejected_agencies(
        summarize_fetched_series(readings, tables.agencies, tables.indicators)
    )


def macro_series_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly table after loading the fetched readings; `is_new` flags appended rows."""
    tables = Tables(spark, folder)
    warehouse = Warehouse.copy_of(tables)
    report = load_macro(warehouse, tables.readings).report
    return warehouse.macro.withColumn(
        "is_new", F.col("record_id") >= report.first_new_id
    )


def macro_revision_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly table after upserting the fetched readings, including revisions."""
    tables = Tables(spark, folder)
    return merge_macro(Warehouse.copy_of(tables), tables.readings)
