"""Mix sources to target proportions using weighted sampling without replacement.

Each source's target is filled with full epochs first. The remainder is sampled as in Efraimidis and
Spirakis, "Weighted Random Sampling with a Reservoir" (2006): a document's sampling key (`draw`) is an
exponential variate divided by its quality weight, and documents are selected in key order until their
sizes add up to the remainder. The plan stores only the cutoff key, so applying it shuffles no text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from econpulse.llm import arrays
from econpulse.llm.arrays import Texts
from econpulse.llm.columns import (
    join_as_struct,
    compute_text_metrics,
    unique_column_name,
    flatten_struct,
)
from econpulse.operators.joins import broadcast_if_small
from econpulse.operators.ordering import assign_ids
from econpulse.session import materialize

# Missing or lower quality scores are clamped to this value so that every document can be sampled.
MIN_QUALITY = 1e-6

_LETTERS = arrays.byte_class(
    [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]
)


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and sampling settings for a data mixture.

    The word budget is `budget` times the corpus word count. It is split across sources by weight,
    with each source capped at `max_epochs` times its size.

    `weights` is either a mapping from source to weight (0 for unlisted sources) or a list assigned
    round-robin to the sources in code point order, nulls last. `quality` names a column of sampling
    weights; the default weight is the fraction of non-whitespace bytes that belong to letters.
    """

    weights: Mapping[str, float] | Sequence[float] = (1.0,)
    budget: float = 1.0
    max_epochs: float = 1.0
    quality: str | None = None
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(f"{self} needs weights, and no negative number")


def _measure_size_and_letter_ratio(texts: Texts) -> dict[str, np.ndarray]:
    n_non_whitespace = np.maximum(texts.count(arrays.NON_WHITESPACE), 1)
    return {
        "size": texts.words().counts,
        "letter_share": texts.count(_LETTERS) / n_non_whitespace,
    }


def _add_sampling_draws(
    docs: DataFrame, mixture: MixtureConfig
) -> tuple[DataFrame, str]:
    """Add a struct of `size` and exponential `draw`; return the DataFrame and the column name."""
    col_name = unique_column_name(docs, "_draw")
    metrics = F.col(col_name)
    quality = (
        F.col(mixture.quality).cast("double")
        if mixture.quality
        else metrics.letter_share
    )
    weight = F.greatest(F.nanvl(quality, F.lit(0.0)), F.lit(MIN_QUALITY))
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(mixture.seed), "doc_id", "text"), 12
    )
    draw = -F.log((hash_bits + 0.5) / 2**52) / weight
    docs = docs.withColumn(
        col_name,
        compute_text_metrics(
            _measure_size_and_letter_ratio, "size long, letter_share double"
        ),
    )
    return (
        docs.withColumn(
            col_name, F.struct(metrics.size.alias("size"), draw.alias("draw"))
        ),
        col_name,
    )


def _source_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _add_source_weights(
    sources: DataFrame, weights: Mapping[str, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        map_entries = chain.from_iterable(
            (source, float(weight)) for source, weight in weights.items()
        )
        weight = F.try_element_at(F.create_map(*map(F.lit, map_entries)), "key.source")
        return materialize(sources.withColumn("weight", F.coalesce(weight, F.lit(0.0))))
    ranked = assign_ids(
        sources, [F.col("key.source").asc_nulls_last()], "rank", start=0
    )
    weight = F.lit([float(w) for w in weights])[
        (F.col("rank") % len(weights)).cast("int")
    ]
    return ranked.withColumn("weight", weight).drop("rank")


def _add_source_targets(sources: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Split the budget by weight, redistributing any excess over a source's cap (water-filling)."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(mixture.max_epochs)
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining_budget, uncapped_weight, next_cap_scale = sources.agg(
            F.sum(size) * float(mixture.budget)
            - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
            F.min(F.when(~is_capped, F.try_divide(cap, weight))),
        ).first()
        if not uncapped_weight or remaining_budget / uncapped_weight <= scale:
            break
        scale = remaining_budget / uncapped_weight
        if scale <= next_cap_scale:
            break
    return sources.withColumn("target", F.least(weight * scale, cap))


def _compute_draw_cutoffs(draws: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the cutoff draw per source at which the cumulative size is closest to `remainder`.

    The sort range-partitions large sources. Each document's prefix sum is the sum within its
    partition plus the totals of the source's earlier partitions, so no task holds a whole source.
    """

    def exclusive_prefix_sum(order_col: str, *partition_cols: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col("size")

    remainders = broadcast_if_small(
        sources.filter("remainder > 0").select("key", "remainder")
    )
    grouped_draws = draws.join(remainders, "key").groupBy("key", "remainder", "draw")
    sorted_draws = grouped_draws.agg(F.sum("size").alias("size")).orderBy(
        "key.source", "draw"
    )
    sorted_draws = materialize(sorted_draws.withColumn("part", F.spark_partition_id()))
    partitions = sorted_draws.groupBy("key", "part").agg(F.sum("size").alias("size"))
    partitions = partitions.select(
        "key", "part", exclusive_prefix_sum("part", "key").alias("earlier")
    )
    midpoint = (
        F.col("earlier")
        + exclusive_prefix_sum("draw", "key", "part")
        + F.col("size") / 2
    )
    candidates = sorted_draws.join(partitions, ["key", "part"]).withColumn(
        "middle", midpoint
    )
    return (
        candidates.filter("middle <= remainder")
        .groupBy("key")
        .agg(F.max("draw").alias("last_draw"))
    )


def _build_sampling_plan(draws: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return each source's size, target, full `epochs`, and cutoff draw for one extra copy."""
    sources = draws.groupBy("key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    sources = _add_source_targets(
        _add_source_weights(sources, mixture.weights), mixture
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - epochs * F.col("source_size")
    sources = sources.withColumns({"epochs": epochs, "remainder": remainder})
    return sources.join(_compute_draw_cutoffs(draws, sources), "key", "left")


def _add_allocation_struct(
    docs: DataFrame, mixture: MixtureConfig
) -> tuple[DataFrame, str]:
    """Add each document's allocation as a struct; return the DataFrame and the column name."""
    with_draws, col_name = _add_sampling_draws(docs, mixture)
    draws = materialize(with_draws.select(_source_key().alias("key"), f"{col_name}.*"))
    with_plan, plan_col_name = join_as_struct(
        with_draws,
        _source_key(),
        broadcast_if_small(_build_sampling_plan(draws, mixture)),
    )
    doc, plan = F.col(col_name), F.col(plan_col_name)
    copies = plan.epochs + F.when(doc.draw <= plan.last_draw, 1).otherwise(0)
    allocation = F.struct(
        doc.size.alias("size"),
        plan.source_size.alias("source_size"),
        plan.target.alias("target"),
        (copies * doc.size).alias("taken"),
        copies.alias("copies"),
    )
    return with_plan.withColumn(col_name, allocation).drop(plan_col_name), col_name


def allocate_documents(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add the number of `copies` of each document in the mixture, based on its `source`.

    `size` is the document's word count, `source_size` and `target` describe its source, and `taken`
    is `copies` times `size`. Documents are never split, so a source misses its target by at most half
    a document. Draws depend only on seed, ID and text, so results are independent of partitioning.

    A null source is treated as its own source, and null text has size 0. A source with no words gets
    no copies. Duplicate rows each count toward the size but share a draw, so they are selected or
    skipped together.
    """
    allocated, col_name = _add_allocation_struct(docs, mixture)
    return flatten_struct(allocated, F.col(col_name)).drop(col_name)


def mix_sources(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return the mixture: each row, unchanged, once per copy assigned by `allocate_documents`."""
    allocated, col_name = _add_allocation_struct(docs, mixture)
    exploded_copies = F.explode(
        F.array_repeat(F.lit(0), F.col(col_name).copies.cast("int"))
    )
    return allocated.withColumn(col_name, exploded_copies).drop(col_name)
