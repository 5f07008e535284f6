"""Near-duplicate detection using MinHash LSH over word shingles.

1. Documents with identical shingle sets are deduplicated into a single node.
2. Each node is assigned to LSH buckets by the bands of its SuperMinHash signature. A bucket's leader
   is its highest-degree member, and all buckets with the same leader form a star graph. Every
   candidate pair is contained in a star.
3. Each star is split into bounded blocks, with the leader replicated to each. A task verifies a
   block's pairs on the full sets, runs union-find, and emits one edge per member instead of all pairs.
4. Members not connected to their leader may have a match in another block; see `crowded_stars`.
5. The spanning forests from all tasks are merged into connected components.

Buckets are never capped or sampled, no task holds more than two blocks, and candidate pairs are never
materialized as rows.
"""

import hashlib
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from econpulse.llm import arrays, minhash
from econpulse.llm.arrays import Texts
from econpulse.llm.columns import document_key, join_as_struct, compute_text_metrics
from econpulse.llm.crowded_stars import required_block_count, link_across_blocks
from econpulse.llm.minhash import Sets
from econpulse.operators.components import connected_components
from econpulse.operators.joins import broadcast_if_small, allow_skew_split
from econpulse.session import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings. Documents match at a Jaccard similarity of `threshold` or more.

    Each shingle has `shingle_words` words. The false negative rate for a pair with similarity s is
    about (1 - s^rows)^bands. With the defaults that is 2e-4 at 0.8, 1e-6 at 0.85, and under 1e-10
    at 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 36
    rows: int = 7

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows) < 1
        ):
            raise ValueError(f"{self} needs a threshold in (0, 1] and positive counts")

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's `key`, unique `row` ID, and shingle set `size`, `digest` and `buckets`."""

    def sketch_batch(texts: Texts) -> dict:
        shingle_sets = minhash.build_shingle_sets(texts, similarity.shingle_words)
        buckets = minhash.compute_band_hashes(
            shingle_sets, similarity.bands, similarity.rows
        )
        return {
            "size": shingle_sets.sizes,
            "digest": [
                hashlib.sha256(values).digest()[:16] for values in shingle_sets.each()
            ],
            "buckets": arrays.to_list_array(
                buckets.ravel(), np.full(len(texts), similarity.bands)
            ),
        }

    sketch_col = compute_text_metrics(
        sketch_batch, "size long, digest binary, buckets array<long>"
    )
    sketches = docs.select(document_key().alias("key"), sketch_col.alias("set"))
    return materialize(
        sketches.select("key", F.monotonically_increasing_id().alias("row"), "set.*")
    )


def _find_bucket_leaders(sketches: DataFrame) -> DataFrame:
    """Return each `node`, its `size`, and the `count` of its shared buckets per `leader`."""
    nodes = sketches.filter(F.col("size") > 0).groupBy("digest", "size")
    nodes = nodes.agg(F.min("row").alias("node"), F.first("buckets").alias("buckets"))
    entries = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter(F.col("count") > 1)
    degree = F.sum(F.col("count") - 1).over(Window.partitionBy("node"))
    entries = materialize(
        entries.join(allow_skew_split(shared_buckets), "bucket").withColumn(
            "count", degree
        )
    )
    leaders = entries.groupBy("bucket").agg(
        F.max(F.struct("count", "node")).node.alias("leader")
    )
    with_leaders = entries.join(allow_skew_split(leaders), "bucket")
    return materialize(with_leaders.groupBy("leader", "node", "size").count())


def _build_candidate_stars(sketches: DataFrame, bands: int) -> DataFrame:
    """Pair each `node` and its `size` with the `leader` of each of its buckets, excluding itself.

    If a leader is in another leader's buckets in most bands, its own buckets are reassigned to that
    leader. A cluster of near duplicates then forms one star around its most central member instead
    of many overlapping stars.
    """
    memberships = _find_bucket_leaders(sketches)
    is_not_leader = F.col("node") != F.col("leader")
    reassignments = memberships.filter(is_not_leader & (2 * F.col("count") > bands))
    reassignments = reassignments.select(
        F.col("node").alias("leader"), F.col("leader").alias("followed")
    )
    stars = memberships.join(broadcast_if_small(reassignments), "leader", "left")
    stars = stars.select(
        F.coalesce("followed", "leader").alias("leader"), "node", "size"
    )
    return materialize(stars.filter(is_not_leader).distinct())


def _link_within_blocks(
    docs: DataFrame, sketches: DataFrame, stars: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each star member with the `root` of its connected component within its block.

    The root is the leader if the component contains it. In multi-block stars, members also store
    the symmetric `difference` between their shingle set and the leader's. `missing` counts the
    leader's shingles that the member lacks.
    """
    block_counts = stars.groupBy("leader").agg(
        required_block_count(F.col("size")).alias("blocks")
    )
    multi_block_stars = broadcast_if_small(block_counts.filter("blocks > 1"))
    assignments = stars.join(multi_block_stars, "leader", "left").fillna({"blocks": 1})
    assignments = assignments.select(
        "leader",
        "blocks",
        F.pmod(F.xxhash64("node"), "blocks").alias("block"),
        F.explode(F.array("leader", "node")).alias("row"),
    )
    candidate_rows = stars.select(
        F.explode(F.array("leader", "node")).alias("row")
    ).distinct()
    candidate_keys = broadcast_if_small(
        sketches.select("key", "row").join(candidate_rows, "row")
    )
    texts = (
        docs.select(document_key().alias("key"), "text")
        .join(candidate_keys, "key")
        .drop("key")
    )

    def link_block(block: pa.Table) -> pa.Table:
        leader = block["leader"][0].as_py()
        block = block.take(np.argsort(block["row"].to_numpy() != leader, kind="stable"))
        shingle_sets = [
            values.view(np.int64)
            for text_slice in arrays.iter_text_slices(block["text"])
            for values in minhash.build_shingle_sets(
                text_slice, similarity.shingle_words
            ).each()
        ]
        nodes = block["row"].to_numpy()
        sizes = np.array([len(values) for values in shingle_sets])
        diff_arrays = [
            np.setxor1d(values, shingle_sets[0], assume_unique=True)
            for values in shingle_sets
        ]
        differences = Sets(
            np.concatenate(diff_arrays),
            np.array([len(values) for values in diff_arrays]),
        )
        pairs = minhash.find_similar_pairs(differences, sizes, similarity.ratio)
        is_single_block = block["blocks"][0].as_py() == 1
        return pa.table(
            {
                "leader": block["leader"],
                "blocks": block["blocks"],
                "node": nodes,
                "root": nodes[minhash.union_find(len(nodes), *pairs)],
                "size": sizes,
                "missing": (differences.sizes + sizes[0] - sizes) // 2,
                "difference": pa.array(
                    [None] * len(nodes) if is_single_block else diff_arrays,
                    pa.list_(pa.int64()),
                ),
            }
        ).slice(1)

    members = assignments.distinct().join(texts.dropDuplicates(["row"]), "row")
    schema = (
        "leader long, blocks long, node long, root long, size long, missing long, "
        "difference array<long>"
    )
    return materialize(
        members.groupBy("leader", "block").applyInArrow(link_block, schema)
    )


def _find_components(
    docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each linked `node` and its `component`, omitting each component's smallest node."""
    members = _link_within_blocks(
        docs, sketches, _build_candidate_stars(sketches, similarity.bands), similarity
    )
    edges = members.select("node", "root")
    multi_block_members = members.filter("blocks > 1")
    if not multi_block_members.filter(F.col("root") != F.col("leader")).isEmpty():
        edges = edges.union(link_across_blocks(multi_block_members, similarity.ratio))
    return connected_components(edges, "node", "root")


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's `key`, `n_shingles`, `component_id`, `kept` and `group` (null if unique)."""
    sketches = _compute_sketches(docs, similarity)
    nodes = sketches.filter(F.col("size") > 0).groupBy("digest")
    nodes = nodes.agg(
        F.min("row").alias("node"),
        F.min("key.doc_id").alias("least"),
        F.count("*").alias("rows"),
    )
    nodes = nodes.join(_find_components(docs, sketches, similarity), "node", "left")
    nodes = nodes.withColumn("group", F.coalesce("component", "node"))
    groups = nodes.groupBy("group").agg(
        F.min("least").alias("least"), F.sum("rows").alias("rows")
    )
    duplicates = nodes.select("digest", "group").join(
        allow_skew_split(groups.filter("rows > 1")), "group"
    )
    component_id = F.coalesce("least", "key.doc_id")
    return sketches.join(duplicates, "digest", "left").select(
        "key",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("key.doc_id")).alias("kept"),
        "group",
    )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    Text is tokenized on ASCII whitespace, ignoring ASCII case. `component_id` is the smallest ID in
    the row's connected component, and the row with that ID is marked `kept`. Matches are verified on
    the full sets of 64-bit shingle hashes, regardless of text length.

    A text with too few words forms a single shingle. Null or blank text has no shingles and never
    matches. Matching uses only the text, so sharing an ID does not link rows, and duplicate rows get
    identical results. Null IDs sort last; a group with only null IDs has a null `component_id`.
    Other columns are ignored.
    """
    return _assign_duplicate_groups(docs, similarity).select(
        "key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ID, unchanged, from each `find_near_duplicates` group.

    If several rows in a group share that ID, an arbitrary one is kept.
    """
    duplicates = _assign_duplicate_groups(docs, similarity).filter(
        F.col("group").isNotNull()
    )
    duplicates = broadcast_if_small(
        duplicates.select("key", "group", "kept").distinct()
    )
    flagged, col_name = join_as_struct(docs, document_key(), duplicates)
    representatives = flagged.filter(F.col(col_name).kept).dropDuplicates([col_name])
    return (
        flagged.filter(F.col(col_name).isNull()).union(representatives).drop(col_name)
    )
