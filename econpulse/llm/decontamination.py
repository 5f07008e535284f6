"""Detect documents that contain passages from an evaluation benchmark.

The benchmark's lookup tables are broadcast and documents are searched within their partitions, so
the corpus is never shuffled. The benchmark size is computed first: if it is too large for a single
broadcast, it is processed one shard at a time, with the same result.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from econpulse.llm import arrays
from econpulse.llm.arrays import Texts
from econpulse.llm.columns import (
    compute_text_metrics,
    unique_column_name,
    flatten_struct,
)
from econpulse.llm.wu_manber import WindowSearch
from econpulse.session import materialize, cache_per_worker


@dataclass(frozen=True)
class ContaminationRule:
    """Settings for contamination detection.

    A document is contaminated if at least `hit_percent` percent of its words fall in n-grams of
    `window` words that match the benchmark. `shard_bytes` limits the benchmark text per broadcast;
    the lookup tables take about ten times that size.
    """

    window: int = 13
    hit_percent: int = 5
    shard_bytes: int = 8 << 20


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Deduplicate and hash-partition the items into one or more shards of about `shard_bytes`."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    )
    items = items.filter(F.length("text") > 0).distinct()
    total_bytes = items.agg(
        F.sum(F.length("text") + F.nvl(F.length("item_id"), F.lit(0)))
    ).first()[0]
    n_shards = math.ceil((total_bytes or 1) / shard_bytes)
    for shard in range(n_shards):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard
        ).toArrow()


def _hits(docs: DataFrame, items: pa.Table, window: int) -> Column:
    """Return a struct column with the word count, matched positions and item ids for one shard."""
    search = WindowSearch(Texts(items["text"].to_pylist()), window)
    # A plain broadcast would pickle classes by reference, and executors may not have them installed.
    serialized = cloudpickle.dumps((search, items["item_id"].combine_chunks()))
    broadcast = docs.sparkSession.sparkContext.broadcast(serialized)
    load_tables = cache_per_worker(
        docs.sparkSession, lambda: pickle.loads(broadcast.value)
    )

    def search_batch(texts: Texts) -> dict:
        tables, item_ids = load_tables()
        matches = tables.search(texts)
        words, (doc_indices, item_indices) = matches.words, matches.pairs.T
        n_hit = arrays.segment_sums(matches.hit, words.bounds)
        positions = np.flatnonzero(matches.hit) - np.repeat(words.bounds[:-1], n_hit)
        n_items = np.bincount(doc_indices, minlength=len(texts))
        return {
            "n_words": words.counts,
            "hit_words": arrays.to_list_array(positions, n_hit),
            "item_ids": arrays.to_list_array(item_ids.take(item_indices), n_items),
        }

    return compute_text_metrics(
        search_batch, "n_words long, hit_words array<int>, item_ids array<string>"
    )


def _add_contamination_struct(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> tuple[DataFrame, str]:
    """Add a struct of matches and the contamination flag; return the DataFrame and column name."""
    hits_col = unique_column_name(docs, "_hits")
    shard_hits_col = unique_column_name(docs, "_shard_hits")
    hits = F.col(hits_col)
    shard_hits = F.col(shard_hits_col)
    shards = _shard_benchmark(benchmark, rule.shard_bytes)
    hits_df = docs.withColumn(hits_col, _hits(docs, next(shards), rule.window))
    for items in shards:
        merged_fields = [
            F.array_union(hits[field], shard_hits[field]).alias(field)
            for field in ("hit_words", "item_ids")
        ]
        # Materialize each pass so that executors hold only one shard in memory at a time.
        hits_df = materialize(hits_df).withColumn(
            shard_hits_col, _hits(docs, items, rule.window)
        )
        hits_df = hits_df.withColumn(
            hits_col, F.struct(hits.n_words.alias("n_words"), *merged_fields)
        )
        hits_df = hits_df.drop(shard_hits_col)
    n_hit = F.size(hits.hit_words).cast("long")
    item_ids = F.array_compact(hits.item_ids)
    result = F.struct(
        hits.n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        F.sort_array(hits.hit_words).alias("hit_words"),
        F.sort_array(F.array_distinct(item_ids)).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= rule.hit_percent * hits.n_words)).alias(
            "contaminated"
        ),
    )
    return hits_df.withColumn(hits_col, result), hits_col


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Add columns describing each document's overlap with a `benchmark` of `item_id` and `text`.

    Text is tokenized on ASCII punctuation and whitespace, ignoring ASCII case. Each item is matched
    by all its n-grams of `rule.window` words, or in full if it is shorter.

    - `n_words`: the document's word count.
    - `hit_words`, `n_hit`: the zero-based positions of words in a matching n-gram, and their count.
    - `item_ids`: the distinct ids of the matched items, as sorted strings.
    - `contaminated`: whether at least one word, and `rule.hit_percent` percent of all words, match.

    Each row is searched independently and in full, so null ids and duplicate rows need no special
    handling. Null or empty text has no words, in either table. An item with a null id still matches
    but is omitted from `item_ids`. An empty benchmark flags no documents.
    """
    flagged_df, struct_col = _add_contamination_struct(docs, benchmark, rule)
    return flatten_struct(flagged_df, F.col(struct_col)).drop(struct_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the rows that `find_contamination` does not flag, unchanged."""
    flagged_df, struct_col = _add_contamination_struct(docs, benchmark, rule)
    return flagged_df.filter(~F.col(struct_col).contaminated).drop(struct_col)
