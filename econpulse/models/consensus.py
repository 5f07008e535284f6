"""One price index per region, spliced from agency series with different bases and date ranges.

Log prices are modeled as an agency fixed effect plus a month effect. Eliminating the agency
effects leaves a month-by-month linear system that is a sum over agencies. Tasks compute partial
sums over hash buckets of a region's agencies, so the solver's input size is bounded by the number
of months, regardless of how many agencies the region has.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from econpulse.plans.studies import get_price_levels
from econpulse.sources.tables import Tables

_EQUATIONS_SCHEMA = (
    "region_id bigint, months array<bigint>, matrix array<double>, target array<double>, "
    "agencies array<double>"
)
_INDEX_SCHEMA = (
    "region_id bigint, month_date date, agency_count bigint, base_month date, "
    "consensus_index double"
)

_Batches = Iterator[pa.RecordBatch]


class _NormalEquations(NamedTuple):
    """The system `matrix @ effects = target` over sorted `months`, with agency counts per month."""

    months: np.ndarray
    matrix: np.ndarray
    target: np.ndarray
    agencies: np.ndarray


def _build_equations(batch: pa.RecordBatch) -> _NormalEquations:
    months, month_idx = np.unique(
        batch["months"].flatten().to_numpy(), return_inverse=True
    )
    agency_idx = batch["months"].value_parent_indices().to_numpy()
    log_prices = batch["logs"].flatten().to_numpy()
    incidence = np.zeros((batch.num_rows, len(months)))
    np.add.at(incidence, (agency_idx, month_idx), 1)
    month_counts = incidence.sum(axis=1)
    agency_counts = incidence.sum(axis=0)
    deviations = (
        log_prices - (np.bincount(agency_idx, log_prices) / month_counts)[agency_idx]
    )
    matrix = np.diag(agency_counts) - incidence.T @ (incidence / month_counts[:, None])
    return _NormalEquations(
        months.astype(np.int64),
        matrix,
        np.bincount(month_idx, deviations),
        agency_counts,
    )


def _deserialize_equations(batches: _Batches) -> Iterator[_NormalEquations]:
    for batch in batches:
        for row in zip(*[batch[name] for name in _NormalEquations._fields]):
            months, matrix, target, agency_counts = (
                cell.values.to_numpy() for cell in row
            )
            yield _NormalEquations(
                months, matrix.reshape(len(months), -1), target, agency_counts
            )


def _add_equations(one: _NormalEquations, other: _NormalEquations) -> _NormalEquations:
    months = np.union1d(one.months, other.months)
    size = len(months)
    total = _NormalEquations(
        months, np.zeros((size, size)), np.zeros(size), np.zeros(size)
    )
    for part in (one, other):
        month_idx = np.searchsorted(months, part.months)
        total.matrix[np.ix_(month_idx, month_idx)] += part.matrix
        total.target[month_idx] += part.target
        total.agencies[month_idx] += part.agencies
    return total


def _find_base_months(matrix: np.ndarray) -> np.ndarray:
    """Return, for each month, the index of the earliest month in its connected component.

    Two months are adjacent if an agency reported in both.
    """
    adjacency = (matrix != 0) | np.eye(len(matrix), dtype=bool)
    labels = np.arange(len(matrix))
    while True:
        new_labels = np.where(adjacency, labels, len(matrix)).min(axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels


def _sum_partial_equations(key: tuple[pa.Scalar, ...], batches: _Batches) -> _Batches:
    total = reduce(_add_equations, map(_build_equations, batches))
    columns = {name: [values.ravel()] for name, values in total._asdict().items()}
    yield pa.record_batch({"region_id": [key[0].as_py()], **columns})


def _solve_region(key: tuple[pa.Scalar, ...], batches: _Batches) -> _Batches:
    months, matrix, target, agency_counts = reduce(
        _add_equations, _deserialize_equations(batches)
    )
    base_idx = _find_base_months(matrix)
    is_free = base_idx != np.arange(len(months))
    effects = np.zeros(len(months))
    effects[is_free] = np.linalg.solve(
        matrix[np.ix_(is_free, is_free)], target[is_free]
    )
    month_dates = months.astype("datetime64[D]")
    yield pa.record_batch(
        {
            "region_id": np.full(len(months), key[0].as_py()),
            "month_date": month_dates,
            "agency_count": agency_counts.astype(np.int64),
            "base_month": month_dates[base_idx],
            "consensus_index": 100 * np.exp(effects),
        }
    )


def consensus_index(prices: DataFrame, shares: int | None = None) -> DataFrame:
    """Compute a least-squares index per region and month from agency prices, which must be positive.

    The index is 100 in `base_month`, the earliest of a set of months connected by shared agencies.
    Each region's agencies are hashed into `shares` buckets, by default one per core.
    """
    shares = shares or prices.sparkSession.sparkContext.defaultParallelism
    observation = F.struct(
        F.unix_date("month_date").alias("months"), F.ln("indicator_value").alias("logs")
    )
    return (
        prices.groupBy("region_id", "agency_id")
        .agg(F.collect_list(observation).alias("points"))
        .withColumn("share", F.pmod(F.xxhash64("agency_id"), F.lit(shares)))
        .select("region_id", "share", "points.months", "points.logs")
        .groupBy("region_id", "share")
        .applyInArrow(_sum_partial_equations, _EQUATIONS_SCHEMA)
        .groupBy("region_id")
        .applyInArrow(_solve_region, _INDEX_SCHEMA)
    )


def regional_consensus_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build one consumer price index per region from whichever agencies reported each month."""
    return consensus_index(get_price_levels(Tables(spark, folder)))
