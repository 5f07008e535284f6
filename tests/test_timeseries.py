"""Tests for monthly time series operators, checked against hand-computed results and pandas."""

from datetime import UTC, date, datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from econpulse.operators import timeseries
from econpulse.plans.features import (
    compute_macro_features,
    monthly_series_panel,
    series_percent_change,
)
from econpulse.schemas import FETCHED_SERIES_KEY, READINGS
from econpulse.settings import STUDY_PERIOD
from econpulse.sources.tables import Tables
from econpulse.streaming.job import StreamJob
from tests.comparison import (
    assert_dataframes_equal,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.odd_tables import write_table

FETCHED_AT = datetime(2024, 1, 1, tzinfo=UTC)


def month(number: int) -> date:
    return date(2020 + (number - 1) // 12, (number - 1) % 12 + 1, 1)


def get_partition_sizes(df) -> list[int]:
    return df.rdd.glom().map(len).collect()


@pytest.fixture
def monthly(frame):
    def build(values: dict[int, float | None]):
        rows = [(1, month(number), value) for number, value in values.items()]
        return frame("key int, month_date date, v double", rows)

    return build


def test_monthly_resampling_uses_last_non_null_reading(frame):
    early, late = (datetime(2024, 1, day, tzinfo=UTC) for day in (1, 2))
    daily_readings = [
        (date(2020, 1, 3), 1.0, late),
        (date(2020, 1, 20), 9.0, early),
        (date(2020, 1, 20), 2.0, late),
        (date(2020, 1, 30), float("nan"), late),
        (date(2020, 1, 31), None, late),
        (date(2020, 3, 1), 7.0, late),
    ]
    readings_df = frame(READINGS, [("A", "X", *reading) for reading in daily_readings])
    monthly_df = timeseries.resample_monthly(readings_df, FETCHED_SERIES_KEY)
    filled_df = timeseries.fill_missing_months(monthly_df, FETCHED_SERIES_KEY)
    expected = [(month(1), 2.0), (month(2), None), (month(3), 7.0)]
    assert collect_sorted_rows(filled_df, "month_date", "month_value") == expected


def test_period_change_skips_missing_months_but_propagates_nulls(monthly):
    series_df = monthly({1: 100.0, 2: 102.0, 4: 105.0, 5: None, 6: 1.0})
    changes_df = timeseries.add_period_change(
        series_df, ["key"], ["month_date"], "v", "change"
    )
    assert [
        row[1] for row in collect_sorted_rows(changes_df, "month_date", "change")
    ] == [None, 2, 3, None, None]


def test_percent_change_is_null_after_gap_or_zero_base(monthly):
    series_df = monthly({1: 100.0, 2: 125.0, 4: 0.0, 5: 5.0})
    growth_df = series_df.select("month_date", timeseries.percent_change("v", ["key"]))
    assert [row[1] for row in collect_sorted_rows(growth_df)] == [
        None,
        25.0,
        None,
        None,
    ]


def test_pivot_unpivot_round_trip(frame):
    values = [(1, "A", 1.0), (1, "B", None), (2, "A", 3.0), (2, "B", 4.0)]
    rows = [(key, month(1), code, value) for key, code, value in values]
    long_df = frame(
        "key int, month_date date, indicator_code string, month_value double", rows
    )
    wide_df = timeseries.pivot_series(
        long_df, ["key"], {"A": "A", "B": "B"}, "month_value"
    )
    assert (
        collect_sorted_rows(
            timeseries.unpivot_series(wide_df, ["key", "month_date"], ["A", "B"])
        )
        == rows
    )


def test_macro_features_exclude_first_twelve_months(monthly):
    series_df = monthly({number: 100.0 + number for number in range(1, 15)})
    indicator_cols = (
        "cpi",
        "unemployment_rate",
        "fed_funds_rate",
        "industrial_production",
    )
    features_df = compute_macro_features(
        series_df.withColumns(dict.fromkeys(indicator_cols, F.col("v"))), ["key"]
    )
    assert collect_sorted_values(features_df, "month_date") == [month(13), month(14)]


def test_state_run_ends_on_gap_or_state_change(monthly):
    runs_df = timeseries.aggregate_state_runs(
        monthly({1: 1.0, 2: 1.0, 4: 1.0, 5: 0.0, 6: 1.0}), ["key"], "v"
    )
    expected = [(month(1), 2), (month(4), 1), (month(5), 1), (month(6), 1)]
    assert collect_sorted_rows(runs_df, "first_month", "month_count") == expected


def test_as_of_join_ignores_future_values_and_other_keys(frame, monthly):
    lookups = [
        (key, month(n))
        for key, n in [(1, 1), (1, 2), (1, 4), (1, 90), (2, 4), (None, 4)]
    ]
    left_df = frame(
        "n int, key int, day date", [(n, *row) for n, row in enumerate(lookups)]
    )
    joined_df = timeseries.join_as_of(
        left_df, monthly({2: 1.0, 3: None, 5: 2.0}), "key", F.col("day")
    )
    assert [row[1] for row in collect_sorted_rows(joined_df, "n", "v")] == [
        None,
        1.0,
        1.0,
        2.0,
        None,
        None,
    ]


def test_percent_change_matches_pandas(spark, odd):
    series_filter = (F.col("agency_code") == "A1") & (
        F.col("indicator_code") == "INDPRO"
    )
    readings_pdf = (
        odd.readings.where(series_filter & STUDY_PERIOD.covers("obs_date"))
        .toPandas()
        .dropna()
    )
    sorted_pdf = readings_pdf.sort_values(["obs_date", "fetched_at", "obs_value"])
    daily_values = sorted_pdf.set_index(pd.to_datetime(sorted_pdf["obs_date"]))[
        "obs_value"
    ]
    monthly_values = daily_values.resample("MS").last()
    growth_df = series_percent_change(spark, odd.folder).where(series_filter)
    result = growth_df.orderBy("month_date").toPandas()
    for column, series, lag_months in [
        ("mom_pct", monthly_values, 1),
        ("yoy_pct_filled", monthly_values.ffill(), 12),
    ]:
        base = series.shift(lag_months)
        expected = (series / base.where(base != 0) - 1) * 100
        assert result[column].tolist() == pytest.approx(expected.tolist(), nan_ok=True)


@pytest.mark.parametrize("report", [series_percent_change, monthly_series_panel])
def test_gap_filling_limits_partition_size(
    spark, tmp_path, configure, monkeypatch, report
):
    readings = [
        (f"A{agency}", "UNRATE", month(number), float(agency + number), FETCHED_AT)
        for agency in range(500)
        for number in (1, 2, 40)
    ]
    write_table(tmp_path, READINGS, readings)
    single_task_df = report(spark, tmp_path)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(timeseries, "ROWS_PER_TASK", 1_000)
    result = report(spark, tmp_path)
    sizes = get_partition_sizes(result)
    assert sum(sizes) == 20_000 and max(sizes) <= 2_000
    assert_dataframes_equal(result, single_task_df)


@pytest.fixture
def crowded(spark, tmp_path) -> Tables:
    """Skewed input: a single series with 28 days in one month, each fetched 50 times."""
    readings = [
        (
            "A",
            "X",
            date(2020, 1, day),
            float(day * minute),
            FETCHED_AT.replace(minute=minute),
        )
        for day in range(1, 29)
        for minute in range(1, 51)
    ]
    write_table(tmp_path, READINGS, readings)
    return Tables(spark, tmp_path)


def test_skewed_series_is_aggregated_across_partitions(
    crowded, like_large_tables, monkeypatch
):
    monkeypatch.setattr(timeseries, "ROWS_PER_TASK", 100)
    sizes = []

    def record_partition_sizes(df):
        sizes.extend(get_partition_sizes(df))
        return df

    timeseries.aggregate_readings(
        crowded.readings, FETCHED_SERIES_KEY, record_partition_sizes
    )
    assert sum(sizes) == 1_400 and max(sizes) <= 200
    monthly_df = timeseries.resample_monthly(
        crowded.readings, FETCHED_SERIES_KEY, fetches=F.count("*")
    )
    assert collect_sorted_rows(monthly_df, "month_date", "month_value", "fetches") == [
        (month(1), 1400.0, 1_400)
    ]


def test_streamed_file_is_aggregated_across_partitions(crowded):
    stream_df = crowded.stream_table(READINGS)
    sizes = []
    repartitioned_df = timeseries.aggregate_readings(
        stream_df, FETCHED_SERIES_KEY, lambda df: df
    )
    job_dir = f"{crowded.folder}/job"
    StreamJob(
        repartitioned_df,
        lambda df, _: sizes.extend(get_partition_sizes(df)),
        list,
        job_dir,
    ).catch_up()
    assert sum(sizes) == 1_400 and max(sizes) <= 350
