"""Trend estimation with the Hodrick-Prescott (HP) filter."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from econpulse.operators.relational import drop_incomplete
from econpulse.schemas import STORED_SERIES_KEY
from econpulse.sources.tables import Tables

# The standard smoothing parameter for monthly data (Ravn and Uhlig, 2002).
MONTHLY_SMOOTHING = 129_600.0


def _banded_cholesky(size: int, smoothing: float) -> np.ndarray:
    """Return the Cholesky factor of `I / smoothing + D D'`, with `D` the second-difference matrix.

    Each row holds the second subdiagonal, first subdiagonal and diagonal entries. Two padding rows
    at each end let the solver avoid boundary checks.
    """
    factor = np.tile([0.0, 0.0, 1.0], (size + 4, 1))
    for i in range(2, size + 2):
        subdiag2 = 1 / factor[i - 2, 2] if i > 3 else 0.0
        subdiag1 = (
            (-4 - subdiag2 * factor[i - 1, 1]) / factor[i - 1, 2] if i > 2 else 0.0
        )
        factor[i] = (
            subdiag2,
            subdiag1,
            np.sqrt(6 + 1 / smoothing - subdiag1**2 - subdiag2**2),
        )
    return factor


def _hp_filter_padded(
    values: np.ndarray, lengths: np.ndarray, smoothing: float
) -> np.ndarray:
    """Compute the HP trends of multiple series, passed and returned as one concatenated array.

    A trend is `y - D' x`, where `(I / smoothing + D D') x = D y`. A shorter series' factor is a
    leading submatrix of the longest one's, so each time step is vectorized across all series.
    """
    max_length = max(int(lengths.max()), 2)
    valid_mask = np.arange(max_length) < lengths[:, None]
    padded = np.zeros(valid_mask.shape)
    padded[valid_mask] = values

    factor = _banded_cholesky(max_length - 2, smoothing)
    x = np.pad(np.diff(padded, 2).T, [(2, 2), (0, 0)])
    for i in range(2, max_length):
        x[i] = (x[i] - factor[i, 0] * x[i - 2] - factor[i, 1] * x[i - 1]) / factor[i, 2]
    x[:max_length] *= valid_mask.T
    for i in reversed(range(2, max_length)):
        x[i] = (
            x[i] - factor[i + 1, 1] * x[i + 1] - factor[i + 2, 0] * x[i + 2]
        ) / factor[i, 2]
    return values - np.diff(x, 2, axis=0).T[valid_mask]


def _hp_filter_by_length(
    values: np.ndarray, lengths: np.ndarray, smoothing: float
) -> np.ndarray:
    """Run `_hp_filter_padded` per length bucket, so that padding at most doubles memory use."""
    trends = np.empty_like(values)
    length_buckets = np.ceil(np.log2(lengths))
    for bucket in np.unique(length_buckets):
        series_mask = length_buckets == bucket
        value_mask = np.repeat(series_mask, lengths)
        trends[value_mask] = _hp_filter_padded(
            values[value_mask], lengths[series_mask], smoothing
        )
    return trends


def add_hp_trend(macro: DataFrame, smoothing: float = MONTHLY_SMOOTHING) -> DataFrame:
    """Return the non-null observations with their series' HP `trend`. Gaps are ignored.

    A stored series has at most one row per month, so it is safe to collect into one array.
    """

    @F.arrow_udf("array<double>")
    def hp_trend_udf(series: pa.Array) -> pa.Array:
        lengths = series.value_lengths().to_numpy()
        trends = _hp_filter_by_length(series.flatten().to_numpy(), lengths, smoothing)
        return pa.ListArray.from_arrays(
            np.append(0, lengths.cumsum()).astype(np.int32), trends
        )

    points = F.sort_array(
        F.collect_list(F.struct("month_date", "record_id", "indicator_value"))
    )
    return (
        drop_incomplete(macro, ["indicator_value"])
        .groupBy(*STORED_SERIES_KEY)
        .agg(points.alias("points"))
        .withColumn("trend", hp_trend_udf("points.indicator_value"))
        .select(*STORED_SERIES_KEY, F.inline(F.arrays_zip("points", "trend")))
        .select(
            "points.record_id",
            *STORED_SERIES_KEY,
            "points.month_date",
            "points.indicator_value",
            "trend",
        )
    )


def series_smooth_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return every stored series with its HP trend. The residual is the cyclical component."""
    return add_hp_trend(Tables(spark, folder).macro)
