"""Filter, key lookup and insert-if-absent operators shared by the loads and the dashboard."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from econpulse.functions import ColumnOrName
from econpulse.functions.numbers import sign_label
from econpulse.operators.joins import allow_skew_split
from econpulse.operators.ordering import top_n_per_group
from econpulse.settings import Period

# No filter (None), a list of region ids, or a DataFrame with a `region_id` column.
RegionFilter = DataFrame | Sequence[int] | None

MAX_CODES_IN_MESSAGE = 20


class UnknownCodeError(LookupError):
    """Raised for codes missing from a lookup table. `codes` holds them and `total` counts them."""

    def __init__(self, codes: DataFrame, total: int):
        (code_col,) = codes.columns
        sample_codes = [
            code for (code,) in codes.orderBy(code_col).take(MAX_CODES_IN_MESSAGE)
        ]
        omitted_count = total - len(sample_codes)
        suffix = (
            f" and {omitted_count} more; see the error's `codes`"
            if omitted_count
            else ""
        )
        super().__init__(f"{total} unknown {code_col}: {sample_codes}{suffix}")
        self.codes, self.total = codes, total


class Lookup(NamedTuple):
    """A lookup table that maps `code_col` to `id_col`."""

    table: DataFrame
    code_col: str
    id_col: str

    def ids(self) -> DataFrame:
        """Return one id per code, keeping the lowest id for duplicate codes."""
        min_id = F.min(self.id_col).alias(self.id_col)
        return allow_skew_split(self.table.groupBy(self.code_col).agg(min_id))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def filter_regions(df: DataFrame, regions: RegionFilter) -> DataFrame:
    """Filter rows by region. An empty selection returns no rows; None disables the filter."""
    if regions is None:
        return df
    if isinstance(regions, DataFrame):
        return df.join(regions, "region_id", "left_semi").select(df.columns)
    return df.filter(F.col("region_id").isin(list(regions)))


def filter_period(
    df: DataFrame, date_col: str, period: Period, regions: RegionFilter = None
) -> DataFrame:
    """Filter rows by period and, optionally, by region."""
    return filter_regions(df.filter(period.covers(date_col)), regions)


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any `subset` column (all columns by default).

    Unlike `dropna`, this predicate can be pushed down to a Parquet scan.
    """
    return reduce(
        lambda acc, name: acc.filter(F.isnotnull(name)), subset or df.columns, df
    )


def split_by_sign(
    df: DataFrame, value_col: str, sign_col: str = "value_sign"
) -> DataFrame:
    """Label each value `non_negative` or `negative`. Null values get a null label."""
    return df.withColumn(sign_col, sign_label(value_col))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row by `order_by`. Key comparison is null-safe."""
    return top_n_per_group(df, keys, order_by, 1).drop("position")


def resolve_keys(
    df: DataFrame, lookup: Lookup, default: int | None = None
) -> DataFrame:
    """Look up the id for each row's code. Unknown codes get `default`, or raise if it is None."""
    resolved = df.join(lookup.ids(), lookup.code_col, "left")
    if default is not None:
        return resolved.fillna({lookup.id_col: default})
    unknown_codes = (
        resolved.filter(F.isnull(lookup.id_col)).select(lookup.code_col).distinct()
    )
    if total := unknown_codes.count():
        raise UnknownCodeError(unknown_codes, total)
    return resolved


def resolve_natural_keys(requests: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Replace the natural keys in `requests` with surrogate ids.

    A null key yields a null id. Requests with an unmatched key are dropped, so a misspelled scope
    never results in an unscoped request.
    """
    for lookup in lookups:
        requests = (
            requests.join(lookup.ids(), lookup.code_col, "left")
            .filter(F.isnull(lookup.code_col) | F.isnotnull(lookup.id_col))
            .drop(lookup.code_col)
        )
    return requests


def insert_if_absent(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName] | None = None,
) -> DataFrame:
    """Return the first incoming row per key absent from `existing`. Key comparison is null-safe."""
    deduplicated = first_per_key(incoming, keys, order_by or incoming.columns)
    stored_keys = existing.select(
        [F.col(key).alias(f"_stored_{key}") for key in keys]
    ).distinct()
    join_condition = [F.col(key).eqNullSafe(F.col(f"_stored_{key}")) for key in keys]
    return deduplicated.join(stored_keys, join_condition, "left_anti")


def count_rows_by_key(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count `incoming_rows` and `stored_rows` per key in either input. Key comparison is null-safe.

    Uses a union and a single aggregation instead of a join to avoid skew from hot keys.
    """
    incoming = incoming.select(*keys)
    existing = existing.select(*keys)
    combined = incoming.withColumn("_new", F.lit(True)).union(
        existing.withColumn("_new", F.lit(False))
    )
    return combined.groupBy(*keys).agg(
        F.count_if("_new").alias("incoming_rows"),
        F.count_if(~F.col("_new")).alias("stored_rows"),
    )
