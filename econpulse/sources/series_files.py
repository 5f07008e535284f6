"""Readers for the CSV, JSON and Parquet series files delivered by data agencies."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from econpulse.operators.relational import union_all
from econpulse.schemas import FETCHED_SERIES_KEY, READINGS
from econpulse.settings import HEADLINE_CODES, STUDY_PERIOD, Period
from econpulse.sources.csv_exports import CSV_OPTIONS
from econpulse.sources.csv_records import read_csv_strict

_CSV_SCHEMA = ", ".join(f"{name} string" for name in READINGS.columns)

# JSON Lines: each document holds one fetch of one series.
_JSON_SCHEMA = (
    "agency_code string, indicator_code string, fetched_at string, "
    "observations array<struct<date: string, value: string>>"
)


def _scan(
    spark: SparkSession, path: str, file_format: str, multi_line: bool
) -> DataFrame:
    if file_format == "parquet":
        return spark.read.schema(READINGS.schema).parquet(path)
    if file_format == "csv":
        if multi_line:
            df = read_csv_strict(spark, path, READINGS.columns)
        else:
            df = spark.read.load(
                path, "csv", _CSV_SCHEMA, **CSV_OPTIONS | {"multiLine": False}
            )
        return df.fillna("", FETCHED_SERIES_KEY)
    if file_format == "json":
        return spark.read.json(path, _JSON_SCHEMA, mode="FAILFAST").select(
            *FETCHED_SERIES_KEY,
            "fetched_at",
            F.inline("observations").alias("obs_date", "obs_value"),
        )
    raise ValueError(f"series files are csv, json or parquet, not {file_format!r}")


def read_series(
    spark: SparkSession,
    path: str,
    file_format: str,
    codes: Sequence[str] | None = HEADLINE_CODES,
    period: Period = STUDY_PERIOD,
    multi_line: bool = False,
) -> DataFrame:
    """Return typed readings within `period` for the series in `codes` (all series if None).

    Non-numeric and non-finite values, such as the `.` missing-value marker, become null.
    A missing or unparseable date in a selected series fails the job; use `find_undated_readings`
    to list those rows. `multi_line` allows line breaks in CSV fields at the cost of a shuffle.
    """
    obs_date = F.col("obs_date").try_cast("date")
    obs_value = F.col("obs_value").try_cast("double")
    is_selected = (
        F.lit(True) if codes is None else F.col("indicator_code").isin(list(codes))
    )
    error_message = F.format_string(
        "unreadable date '%s' in series %s %s", "obs_date", *FETCHED_SERIES_KEY
    )
    date_check = F.when(
        is_selected & obs_date.isNull(), F.raise_error(error_message)
    ).otherwise(True)
    in_period = obs_date.between(period.start, period.end) | obs_date.isNull()
    readings = _scan(spark, path, file_format, multi_line).filter(
        is_selected & in_period & date_check
    )
    return readings.select(
        *FETCHED_SERIES_KEY,
        obs_date.alias("obs_date"),
        F.when(F.abs(obs_value) < float("inf"), obs_value).alias("obs_value"),
        F.col("fetched_at").try_cast("timestamp").alias("fetched_at"),
    )


def find_undated_readings(
    spark: SparkSession, path: str, file_format: str, multi_line: bool = False
) -> DataFrame:
    """Return the raw readings whose date is missing or unparseable."""
    readings = _scan(spark, path, file_format, multi_line).select(READINGS.columns)
    return readings.filter(F.col("obs_date").try_cast("date").isNull())


def read_landed_series(
    spark: SparkSession,
    paths: Mapping[str, str],
    codes: Sequence[str] | None = HEADLINE_CODES,
    period: Period = STUDY_PERIOD,
    multi_line: bool = False,
) -> DataFrame:
    """Union the readings from several file formats. `paths` maps each `file_format` to its path."""
    return union_all(
        read_series(spark, path, file_format, codes, period, multi_line).withColumn(
            "file_format", F.lit(file_format)
        )
        for file_format, path in paths.items()
    )
