"""Streaming jobs that maintain the monthly values and latest readings of fetched series."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from econpulse.functions.numbers import nan_to_null
from econpulse.operators.ordering import top_n_per_group
from econpulse.operators.relational import filter_period
from econpulse.operators.timeseries import resample_monthly
from econpulse.schemas import FETCHED_SERIES_KEY, READINGS
from econpulse.session import make_work_dir_path
from econpulse.settings import STUDY_PERIOD, Period
from econpulse.sources.stored import KeyedTable
from econpulse.sources.tables import Tables
from econpulse.streaming.job import StreamJob

_SERIES_KEY_SCHEMA = "agency_code string, indicator_code string"
_MONTHLY_SCHEMA = (
    f"{_SERIES_KEY_SCHEMA}, month_date date, obs_date date, month_value double"
)
_LATEST_SCHEMA = f"{_SERIES_KEY_SCHEMA}, newest array<struct<obs_date: date, fetched_at: timestamp, obs_value: double>>"


def _drop_missing_values(readings: DataFrame) -> DataFrame:
    return readings.filter(nan_to_null("obs_value").isNotNull())


def monthly_values_job(
    readings: DataFrame, job_folder: str, period: Period = STUDY_PERIOD
) -> StreamJob:
    """Build a job that upserts monthly values. State holds one reading per series and month."""
    keys = [*FETCHED_SERIES_KEY, "month_date"]
    table = KeyedTable(
        readings.sparkSession, f"{job_folder}/monthly", _MONTHLY_SCHEMA, keys
    )
    valid_readings = _drop_missing_values(filter_period(readings, "obs_date", period))
    monthly = resample_monthly(valid_readings, FETCHED_SERIES_KEY)
    return StreamJob(
        monthly, lambda batch, _: table.upsert(batch), table.read, job_folder, "update"
    )


def get_latest_two_readings(readings: DataFrame) -> DataFrame:
    """Return an array per series with the latest revision for each of its two most recent dates.

    Each input partition is first filtered to its own two latest dates per series to reduce shuffle.
    """
    partition_window = Window.partitionBy(*FETCHED_SERIES_KEY, "origin").orderBy(
        F.desc("obs_date")
    )
    recent_readings = (
        readings.withColumn("origin", F.spark_partition_id())
        .withColumn("recency", F.dense_rank().over(partition_window))
        .filter(F.col("recency") <= 2)
    )
    daily_readings = recent_readings.groupBy(*FETCHED_SERIES_KEY, "obs_date").agg(
        F.max(F.struct("obs_date", "fetched_at", "obs_value")).alias("reading")
    )
    return (
        top_n_per_group(daily_readings, FETCHED_SERIES_KEY, [F.desc("obs_date")], 2)
        .groupBy(*FETCHED_SERIES_KEY)
        .agg(F.sort_array(F.collect_list("reading"), asc=False).alias("newest"))
    )


def latest_readings_job(readings: DataFrame, job_folder: str) -> StreamJob:
    """Build a job that maintains the latest and previous reading of each series.

    New readings are only compared with those two, so the output table doubles as the state. Each
    batch is reduced to two readings per series, merged with the stored pair and upserted.
    """
    spark = readings.sparkSession
    table = KeyedTable(
        spark, f"{job_folder}/newest", _LATEST_SCHEMA, FETCHED_SERIES_KEY
    )

    def merge_batch(batch: DataFrame, _: str) -> None:
        existing_df = table.read(batch).withColumnRenamed("newest", "stored")
        candidates = F.sort_array(
            F.concat("newest", F.coalesce("stored", F.array())), asc=False
        )
        latest = F.col("both")[0]
        earlier_readings = F.filter(
            "both", lambda reading: reading["obs_date"] < latest["obs_date"]
        )
        merged_df = (
            get_latest_two_readings(batch)
            .join(existing_df, list(FETCHED_SERIES_KEY), "left")
            .withColumn("both", candidates)
            .withColumn(
                "newest", F.concat(F.array(latest), F.slice(earlier_readings, 1, 1))
            )
        )
        changed_df = merged_df.filter(~F.col("newest").eqNullSafe(F.col("stored")))
        table.upsert(changed_df.select(*FETCHED_SERIES_KEY, "newest"))

    def read_result() -> DataFrame:
        latest = F.get("newest", 0)
        previous = F.get("newest", 1)
        return table.read().select(
            *FETCHED_SERIES_KEY,
            latest["obs_date"].alias("latest_date"),
            latest["obs_value"].alias("latest_value"),
            previous["obs_date"].alias("previous_date"),
            previous["obs_value"].alias("previous_value"),
            (latest["obs_value"] - previous["obs_value"]).alias("value_change"),
        )

    return StreamJob(
        _drop_missing_values(readings), merge_batch, read_result, job_folder
    )


def stream_monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute monthly values per series, handling out-of-order data and revisions."""
    readings = Tables(spark, folder).stream_table(READINGS)
    return monthly_values_job(
        readings, make_work_dir_path(spark, "monthly-series")
    ).catch_up()


def stream_series_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute each series' latest reading and its change from the previous one."""
    readings = Tables(spark, folder).stream_table(READINGS)
    return latest_readings_job(
        readings, make_work_dir_path(spark, "series-latest")
    ).catch_up()
