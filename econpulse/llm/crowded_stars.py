"""Find edges between near-duplicate candidates in groups too large for a single task.

A star is a leader plus the candidates that share a bucket with it. An oversized star is split
into blocks, so a member that did not join the leader's cluster in its own block may still match
a member of another. Exact bounds prune most such pairs without comparing them.

For a threshold p / q, define a member's cost as q times the number of leader shingles it lacks,
plus p times the number of shingles it adds. Two members match if and only if

    (p + q) * (differences from the leader common to both) >= sum of costs - (q - p) * leader size.

A member's deficit is cost - (q - p) * leader size, which is positive unless it matches the leader.
Its gain is (p + q) * (differences shared with any other member) - cost. A match requires each
member's gain to be at least the other's deficit. A near-duplicate that only inserts or substitutes
unique words gains nothing, so a star made up of those is pruned entirely. The remaining members
are compared in tiles of two bounded-size blocks, at a cost proportional to the product of the
sizes of the two sides.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from econpulse.llm import arrays, minhash
from econpulse.llm.minhash import Sets
from econpulse.operators.joins import broadcast_if_small
from econpulse.session import materialize

# Block size limits: the (min, max) target member count, which grows with the star, and shingles.
BLOCK_MEMBERS = (64, 512)
SHINGLES_PER_BLOCK = 500_000

# Sentinel for a shingle that occurs in more than one node. Real node IDs are never negative.
_MULTIPLE_OWNERS = -1


def required_block_count(shingles: Column) -> Column:
    """Aggregate per-row shingle counts into the number of blocks needed, ignoring nulls."""
    n_members, (min_members, max_members) = F.count(shingles), BLOCK_MEMBERS
    block_size = F.least(
        F.greatest(2 * F.sqrt(n_members), F.lit(min_members)), F.lit(max_members)
    )
    n_blocks = F.greatest(n_members / block_size, F.sum(shingles) / SHINGLES_PER_BLOCK)
    return F.least(F.ceil(n_blocks), n_members)


def _to_sets(lists: pa.ListArray) -> Sets:
    return Sets(lists.flatten().to_numpy(), lists.value_lengths().to_numpy())


def _shard_shingle_owners(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct difference shingles and their nodes for each run of rows with one leader.

    Shingles are hash-partitioned into one shard per block of the star, with one row per shard.
    """
    for batch in batches:
        run_starts = np.flatnonzero(arrays.run_start_mask(batch["leader"].to_numpy()))
        for start, end in pairwise([*run_starts, len(batch)]):
            members = batch[start:end]
            differences = _to_sets(members["difference"])
            shingles, first_idx, counts = np.unique(
                differences.values, return_index=True, return_counts=True
            )
            nodes = np.where(
                counts == 1,
                members["node"].to_numpy()[differences.owners[first_idx]],
                _MULTIPLE_OWNERS,
            )
            shard_ids = shingles % members["blocks"][0].as_py()
            order, (shards, sizes) = np.argsort(shard_ids), np.unique(
                shard_ids, return_counts=True
            )
            yield pa.record_batch(
                {
                    "leader": pa.repeat(members["leader"][0], len(shards)),
                    "shard": shards,
                    "shingles": arrays.to_list_array(shingles[order], sizes),
                    "nodes": arrays.to_list_array(nodes[order], sizes),
                }
            )


def _count_exclusive_shingles(shard: pa.Table) -> pa.Table:
    shingles, nodes = (
        pc.list_flatten(shard[name]).to_numpy() for name in ("shingles", "nodes")
    )
    is_exclusive = ~arrays.duplicate_mask(shingles) & (nodes != _MULTIPLE_OWNERS)
    nodes, exclusive_counts = np.unique(nodes[is_exclusive], return_counts=True)
    leader = pa.repeat(shard["leader"][0], len(nodes))
    return pa.table({"leader": leader, "node": nodes, "own": exclusive_counts})


def _add_similarity_bounds(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Add `deficit`, `gain` and an `outside` flag for members not in the leader's cluster.

    Members with more exclusive shingles than a matching pair can differ by are dropped. An outside
    member that has joined the leader of another star takes that leader as its `root`.
    """
    owners_df = members.mapInArrow(
        _shard_shingle_owners,
        "leader long, shard long, shingles array<long>, nodes array<long>",
    )
    counts_df = owners_df.groupBy("leader", "shard").applyInArrow(
        _count_exclusive_shingles, "leader long, node long, own long"
    )
    counts_df = counts_df.groupBy("leader", "node").agg(F.sum("own").alias("own"))

    p, q = threshold.as_integer_ratio()
    n_exclusive = F.coalesce("own", F.lit(0))
    size = F.col("size")
    n_missing = F.col("missing")
    n_added = F.size("difference") - n_missing
    cost = q * n_missing + p * n_added
    is_outside = F.col("root") != F.col("leader")
    matched_star = F.max(F.when(~is_outside, F.struct("blocks", "leader"))).over(
        Window.partitionBy("node")
    )
    bound_cols = {
        "deficit": cost - (q - p) * (size + n_missing - n_added),
        "gain": (p + q) * (n_missing + n_added - n_exclusive) - cost,
        "outside": is_outside,
        "root": F.coalesce(F.when(is_outside, matched_star.leader), "root"),
    }
    joined_df = members.join(counts_df, ["leader", "node"], "left")
    return joined_df.withColumns(bound_cols).filter(p * n_exclusive <= (q - p) * size)


def _add_matching_roles(members: DataFrame) -> DataFrame:
    """Add the flags `seeks` (probe side), `offers` (candidate side) and `main`.

    `main` marks the largest cluster other than the leader's. Its members are already connected,
    so they need not be compared with each other again.
    """
    clusters_df = members.groupBy("leader", "root", "outside").agg(
        F.count("*").alias("n"),
        F.min("deficit").alias("deficit"),
        F.max("gain").alias("gain"),
    )
    is_outside = F.col("outside")
    stars_df = clusters_df.groupBy("leader").agg(
        F.min(F.when(is_outside, F.col("deficit"))).alias("least_deficit"),
        F.max("gain").alias("greatest_gain"),
        F.max(F.when(is_outside, F.struct("n", "root"))).root.alias("main_root"),
    )
    unresolved_stars_df = broadcast_if_small(
        stars_df.filter("greatest_gain >= least_deficit")
    )
    role_cols = {
        "seeks": is_outside & (F.col("deficit") <= F.col("greatest_gain")),
        "offers": F.col("gain") >= F.col("least_deficit"),
        "main": F.col("root") == F.col("main_root"),
    }
    return members.join(unresolved_stars_df, "leader").withColumns(role_cols)


def tiles(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign members to tiles, each pairing probe block `seeks` with candidate block `offers`."""
    members = _add_matching_roles(
        materialize(_add_similarity_bounds(members, threshold))
    )
    is_main = F.col("main")
    sides = ("seeks", "offers")

    def count_blocks(side: str) -> Column:
        conditions = {"rest": F.col(side) & ~is_main, "main": F.col(side) & is_main}
        counts = [
            required_block_count(F.when(condition, F.size("difference"))).alias(name)
            for name, condition in conditions.items()
        ]
        return F.struct(*counts).alias(f"{side}_blocks")

    block_counts_df = broadcast_if_small(
        members.groupBy("leader").agg(*map(count_blocks, sides))
    )

    def assign_tiles(side: str, other_side: str) -> DataFrame:
        side_counts = F.col(f"{side}_blocks")
        other_counts = F.col(f"{other_side}_blocks")
        node_hash = F.xxhash64("node")
        block_id = F.when(
            is_main, side_counts.rest + F.pmod(node_hash, side_counts.main)
        ).otherwise(F.pmod(node_hash, side_counts.rest))
        n_other_blocks = other_counts.rest + F.when(is_main, 0).otherwise(
            other_counts.main
        )
        other_block_id = F.explode(
            F.when(n_other_blocks > 0, F.sequence(F.lit(0), n_other_blocks - 1))
        )
        side_df = members.filter(side).join(block_counts_df, "leader")
        return side_df.select(
            "leader",
            block_id.alias(side),
            other_block_id.alias(other_side),
            "root",
            "size",
            "difference",
        )

    return assign_tiles(*sides).unionByName(assign_tiles(*reversed(sides)))


def link_across_blocks(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return `node` to `root` edges that merge clusters across the blocks of each star."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        differences = _to_sets(tile["difference"].combine_chunks())
        left_idx, right_idx = minhash.find_similar_pairs(
            differences, tile["size"].to_numpy(), threshold
        )
        roots, cluster_ids = np.unique(tile["root"].to_numpy(), return_inverse=True)
        merged_roots = roots[
            minhash.union_find(
                len(roots), cluster_ids[left_idx], cluster_ids[right_idx]
            )
        ]
        return pa.table({"node": roots, "root": merged_roots}).filter(
            roots != merged_roots
        )

    grouped_tiles = tiles(members, threshold).groupBy("leader", "seeks", "offers")
    return grouped_tiles.applyInArrow(find_tile_edges, "node long, root long")
