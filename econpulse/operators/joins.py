"""Join helpers that minimize shuffles and handle key skew.

A plain join of two scanned tables does not need these: Spark broadcasts a side whose files are
small, and otherwise splits skewed partitions at runtime. It cannot plan either for a side produced
by an aggregation, which is the case handled here.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from econpulse.session import materialize

# Row limit for broadcasting a narrow DataFrame based on its actual count.
MAX_BROADCAST_ROWS = 200_000

# A key gets one salt per this many rows, and only the largest keys are salted.
ROWS_PER_SALT = 50_000
MAX_SALTED_KEYS = 10_000

# Expected number of sampled rows per salt, which sets the sample fraction for estimating key sizes.
SAMPLES_PER_SALT = 100


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`.

    Spark then broadcasts `df` by itself, the other side is not shuffled, and skew does no harm.
    """
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def broadcast_if_small(
    summary: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Broadcast a narrow aggregate if it is small, regardless of the size of its input.

    Unless already broadcastable, it is materialized and counted first. Above `max_rows` it is
    returned without a hint, so Spark uses a shuffle join and can split skewed partitions.
    """
    if is_broadcastable(summary):
        return summary
    materialized_df = materialize(summary)
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )


def allow_skew_split(aggregated: DataFrame) -> DataFrame:
    """Let Spark split skewed partitions when `aggregated` is the lookup side of a join.

    The join would otherwise reuse the aggregation's partitions, and those cannot be split.
    """
    return aggregated if is_broadcastable(aggregated) else aggregated.hint("rebalance")


def prefilter_by_batch(
    stored_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Prefilter `stored_df` to rows whose key hash appears in a small `batch_df`.

    This lets a daily load be compared with years of history without shuffling it. Only the batch's
    key hashes are broadcast, so false positives may remain. Filtering is skipped if the batch
    exceeds `max_rows` or `stored_df` is itself broadcastable.
    """
    if is_broadcastable(stored_df) or batch_df.count() > max_rows:
        return stored_df
    key_hash = F.xxhash64(*keys)
    batch_hashes = F.broadcast(batch_df.select(key_hash.alias("_wanted")))
    return stored_df.join(batch_hashes, key_hash == F.col("_wanted"), "left_semi")


def prefilter_keys_by_batch(
    stored_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Apply `prefilter_by_batch` to only the key columns of `stored_df`."""
    return prefilter_by_batch(stored_df.select(*keys), batch_df, keys, max_rows)


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> dict[int, int]:
    """Map the hashes of the largest keys, at most `MAX_SALTED_KEYS`, to their salt counts."""
    fraction = min(1.0, SAMPLES_PER_SALT / rows_per_salt)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = (
        df.sample(fraction, seed=0)
        .groupBy(F.xxhash64(*keys))
        .agg((F.count("*") / (fraction * rows_per_salt)).alias("salts"))
        .filter(F.col("salts") > 1)
        .orderBy(F.desc("salts"))
        .take(MAX_SALTED_KEYS)
    )
    return {
        key_hash: min(math.ceil(num_salts), num_partitions)
        for key_hash, num_salts in hot_keys
    }


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join `df` to a lookup that has few rows per key, salting hot keys across many tasks.

    The salt is derived from the input partition ID, which spreads even exact duplicates and is
    stable across task retries. Lookup rows are replicated for hot keys only. Hot key detection is
    approximate but only affects load balancing: the result is the same as a plain join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a salted join cannot keep unmatched lookup rows, as {how!r} would"
        )
    salt_counts = (
        {} if is_broadcastable(lookup) else _find_hot_keys(df, keys, rows_per_salt)
    )
    if not salt_counts:
        return df.join(lookup, list(keys), how)
    hot_keys_table = pa.table(
        {"_hot": list(salt_counts), "_salts": list(salt_counts.values())}
    )
    hot_keys_df = df.sparkSession.createDataFrame(hot_keys_table)

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(
                F.broadcast(hot_keys_df), F.xxhash64(*keys) == F.col("_hot"), "left"
            )
            .fillna({"_salts": 1})
            .withColumn("_salt", salt)
            .drop("_hot", "_salts")
        )

    salted_df = add_salt(df, F.spark_partition_id() % F.col("_salts"))
    replicated_lookup = add_salt(
        lookup, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
