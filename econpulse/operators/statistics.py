"""Exact summary statistics for bounded and arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from econpulse.operators.ordering import assign_ids
from econpulse.operators.timeseries import unpivot_series

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *aggregates: Column,
) -> DataFrame:
    """Compute linearly interpolated quantiles and `aggregates` over each group's non-null values.

    `percentile` buffers a whole group in one task's memory. This instead ranks all rows with a
    distributed sort, computes the ranks on either side of each quantile, and joins back only
    those rows. `quantiles` maps output column names to probabilities.
    """
    ranked = assign_ids(df.filter(F.isnotnull(value_col)), [*keys, value_col], "_rank")
    groups = ranked.groupBy(*keys).agg(
        *aggregates, F.min("_rank").alias("_first"), F.count("*").alias("_size")
    )
    offsets = {name: (F.col("_size") - 1) * p for name, p in quantiles.items()}
    ranks = [
        F.col("_first") + fn(pos)
        for pos in offsets.values()
        for fn in (F.floor, F.ceil)
    ]
    bounding_rows = groups.withColumn(
        "_rank", F.explode(F.array_distinct(F.array(*ranks)))
    ).join(ranked.select("_rank", F.col(value_col).alias("_value")), "_rank")

    def interpolate(offset: Column) -> Column:
        row_offset = F.col("_rank") - F.col("_first")
        lower = F.max(F.when(row_offset == F.floor(offset), F.col("_value")))
        upper = F.max(F.when(row_offset == F.ceil(offset), F.col("_value")))
        return lower + (upper - lower) * (offset - F.floor(offset))

    return (
        bounding_rows.groupBy(groups.columns)
        .agg(*[interpolate(offset).alias(name) for name, offset in offsets.items()])
        .drop("_first", "_size")
    )


def _summary_aggregates(value_col: str) -> list[Column]:
    return [
        F.count(value_col).alias("value_count"),
        F.avg(value_col).alias("mean_value"),
        F.stddev_samp(value_col).alias("std_value"),
        F.min(value_col).alias("min_value"),
        F.max(value_col).alias("max_value"),
    ]


def _describe_in_memory(value_col: str) -> Column:
    percentiles = F.percentile(value_col, list(QUARTILES.values()))
    quartiles = [percentiles[index].alias(name) for index, name in enumerate(QUARTILES)]
    return F.struct(*_summary_aggregates(value_col), *quartiles).alias(value_col)


def describe_series(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    decimals: int | None = None,
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per column.

    With `keys`, each group must be a single monthly series, so that its size is bounded. Without
    `keys`, all rows are summarized as one group of any size. `decimals` applies half-even rounding.
    """
    if keys:
        per_key = df.groupBy(*keys).agg(*map(_describe_in_memory, columns))
        summary = unpivot_series(per_key, keys, columns, "feature", "stats").select(
            "*", "stats.*"
        )
    else:
        long_df = unpivot_series(df, keys, columns, "feature", "value")
        summary = exact_quantiles(
            long_df, ["feature"], "value", QUARTILES, *_summary_aggregates("value")
        )
    stat_cols = ["mean_value", "std_value", "min_value", *QUARTILES, "max_value"]
    if decimals is not None:
        summary = summary.withColumns(
            {name: F.bround(name, decimals) for name in stat_cols}
        )
    return summary.select(*keys, "feature", "value_count", *stat_cols)
