"""Operators for monthly time series stored as rows with a `month_date` column.

Readings are first aggregated to one row per series and month, with a bounded row count per task.
A series then has at most one row per calendar month regardless of its number of readings, so
window functions partitioned by series are safe.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from econpulse.functions import ColumnOrName, as_column
from econpulse.functions.dates import month_index, month_start
from econpulse.functions.numbers import growth_percent, nan_to_null
from econpulse.operators.joins import broadcast_if_small, is_broadcastable

# Approximate upper bound on the rows (readings or gap-filled months) sorted by one task.
ROWS_PER_TASK = 2_000_000


def reading_sort_key() -> Column:
    """Return a struct sort key whose max is the latest reading; null if the value is null or NaN.

    Orders by observation date, then fetch time, then value.
    """
    is_valid = nan_to_null("obs_value").isNotNull()
    return F.when(is_valid, F.struct("obs_date", "fetched_at", "obs_value"))


def aggregate_readings(
    readings: DataFrame,
    keys: Sequence[str],
    monthly_agg: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `monthly_agg`, an aggregation by `keys` and month, with partitions sized by row count.

    The aggregation and downstream windows sort every row in a partition. Spark sizes partitions by
    compressed bytes and readings are only a few bytes each, so large inputs are counted and
    repartitioned by key. The windows reuse that shuffle. If a key is too large for one task, the
    partition key is salted and only the monthly aggregates are repartitioned by key. Streaming
    input cannot be counted, so it is always salted.
    """
    shuffle_partitions = int(
        readings.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted_keys = [*keys, "obs_date", "fetched_at", F.spark_partition_id()]
    if readings.isStreaming:
        return monthly_agg(readings.repartition(shuffle_partitions, *salted_keys))
    if is_broadcastable(readings):
        return monthly_agg(readings)
    month_span = month_index(F.max("obs_date")) - month_index(F.min("obs_date")) + 1
    key_sizes = readings.groupBy(*keys).agg(
        F.greatest(F.count("*"), month_span).alias("_rows")
    )
    total_rows, max_key_rows = key_sizes.agg(F.sum("_rows"), F.max("_rows")).first()
    if (total_rows or 0) <= ROWS_PER_TASK:
        return monthly_agg(readings)
    num_tasks = max(math.ceil(total_rows / ROWS_PER_TASK), shuffle_partitions)
    partition_cols = salted_keys if max_key_rows > ROWS_PER_TASK else keys
    return monthly_agg(readings.repartition(num_tasks, *partition_cols)).repartition(
        num_tasks, *keys
    )


def resample_monthly(
    readings: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last valid reading per series and month as `obs_date` and `month_value`.

    A month with only missing values yields a row with nulls. `aggregates` are additional
    aggregations over each month's readings. Supports streaming DataFrames.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]

    def aggregate_by_month(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(*keys, month_start("obs_date").alias("month_date"))
        return grouped.agg(F.max(reading_sort_key()).alias("last"), *agg_exprs)

    return (
        aggregate_readings(readings, keys, aggregate_by_month)
        .withColumns(
            {"obs_date": F.col("last.obs_date"), "month_value": F.col("last.obs_value")}
        )
        .drop("last")
    )


def pivot_series(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, str], value: ColumnOrName
) -> DataFrame:
    """Pivot to one column per series, taking the maximum `value` per key and month.

    `columns` maps indicator codes to column names.
    """
    return df.groupBy(*keys, "month_date").agg(
        *[
            F.max(F.when(F.col("indicator_code") == code, as_column(value))).alias(name)
            for code, name in columns.items()
        ]
    )


def unpivot_series(
    panel: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    name_col: str = "indicator_code",
    value_col: str = "indicator_value",
) -> DataFrame:
    """Unpivot series columns from wide to long format, keeping rows with null values.

    Unlike `DataFrame.unpivot`, this preserves the panel's partitioning for downstream steps.
    """
    structs = [
        F.struct(F.lit(name).alias(name_col), F.col(name).alias(value_col))
        for name in columns
    ]
    return panel.select(*ids, F.inline(F.array(*structs)))


def fill_missing_months(monthly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a row of nulls for every month missing between a key's first and last month."""
    value_cols = [name for name in monthly.columns if name not in (*keys, "month_date")]
    next_month = F.lead("month_date").over(
        Window.partitionBy(*keys).orderBy("month_date")
    )
    gap_months = F.coalesce(
        month_index("_next") - month_index("month_date") - 1, F.lit(0)
    )
    return (
        monthly.withColumn("_next", next_month)
        .withColumn("_ahead", F.explode(F.sequence(F.lit(0), gap_months)))
        .select(
            *keys,
            F.add_months("month_date", "_ahead").alias("month_date"),
            *[
                F.when(F.col("_ahead") == 0, F.col(name)).alias(name)
                for name in value_cols
            ],
        )
    )


def add_period_change(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    change_col: str,
) -> DataFrame:
    """Add the difference from the series' previous row, and that row's month as `previous_month`.

    Missing months are skipped: April is compared with February when March has no row.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {
            "previous_month": F.lag("month_date").over(window),
            change_col: F.col(value_col) - F.lag(value_col).over(window),
        }
    )


def lag_months(value_col: str, keys: Sequence[str], months: int) -> Column:
    """Return the series' value exactly `months` calendar months earlier, or null if missing."""
    window = Window.partitionBy(*keys).orderBy(month_index("month_date"))
    return F.max(value_col).over(window.rangeBetween(-months, -months))


def forward_fill(value_col: str, keys: Sequence[str]) -> Column:
    """Fill nulls with the most recent non-null value in the series."""
    window = Window.partitionBy(*keys).orderBy("month_date")
    return F.last(value_col, ignorenulls=True).over(window)


def percent_change(
    value_col: str, keys: Sequence[str], months: int = 1, unbroken: bool = False
) -> Column:
    """Return the percent change over `months` calendar months (1 for monthly, 12 for yearly).

    A missing base month yields null; apply `forward_fill` first to fill gaps. Set `unbroken` if no
    months are missing, e.g. after `fill_missing_months`, to use a faster row-based lag.
    """
    if unbroken:
        base = F.lag(value_col, months).over(
            Window.partitionBy(*keys).orderBy("month_date")
        )
    else:
        base = lag_months(value_col, keys, months)
    return growth_percent(value_col, base)


def aggregate_state_runs(
    monthly: DataFrame, keys: Sequence[str], state_col: str, *aggregates: Column
) -> DataFrame:
    """Aggregate each run of consecutive months in the same state to one row (gaps and islands)."""
    state_window = Window.partitionBy(*keys, state_col).orderBy("month_date")
    return (
        monthly.withColumn(
            "_spell", month_index("month_date") - F.row_number().over(state_window)
        )
        .groupBy(*keys, state_col, "_spell")
        .agg(
            F.min("month_date").alias("first_month"),
            F.max("month_date").alias("last_month"),
            F.count("*").alias("month_count"),
            *aggregates,
        )
        .drop("_spell")
    )


def join_as_of(
    rows: DataFrame, timeline: DataFrame, key: str, as_of_month: Column
) -> DataFrame:
    """Join each row to its key's latest non-null `timeline` values at or before `as_of_month`.

    `timeline` must have one row per key and month. Only the distinct (key, month) pairs of `rows`
    go through the window; the results are then equi-joined back to `rows`.
    """
    value_cols = [name for name in timeline.columns if name not in (key, "month_date")]
    lookup_keys = rows.select(key, as_of_month.alias("month_date")).distinct()
    as_of_values = (
        lookup_keys.withColumn("_asked", F.col("month_date"))
        .unionByName(timeline, allowMissingColumns=True)
        .select(
            key,
            "_asked",
            *[forward_fill(name, [key]).alias(name) for name in value_cols],
        )
        .filter(F.isnotnull("_asked"))
    )
    return (
        rows.withColumn("_asked", as_of_month)
        .join(broadcast_if_small(as_of_values), [key, "_asked"], "left")
        .select(*rows.columns, *value_cols)
    )
