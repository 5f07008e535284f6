"""Store a corpus as compressed token ids, for sequential or random access by a training job.

A corpus folder contains two Parquet tables, which Spark commits in full even if executors are lost:

- `shards`: files sorted by `doc_id`. Each row has a document's ids as `pfor`-encoded `blocks`,
  the byte offset of each block, and the document's token `offset` within its `shard`.
- `index`: each `shard` with the total number of tokens in all preceding shards.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from econpulse.llm import arrays, pfor
from econpulse.llm.tokenization import Encoder
from econpulse.operators.joins import broadcast_if_small
from econpulse.session import cache_per_worker

SHARD_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, blocks binary, block_starts array<int>"
INDEX_SCHEMA = "shard int, shard_start long"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _pack_token_ids(
    ids: np.ndarray, lengths: np.ndarray, percentile: int
) -> dict[str, pa.Array]:
    data, block_sizes = pfor.encode(ids, lengths, percentile)
    block_counts = pfor.block_counts(lengths)
    block_offsets = arrays.counts_to_offsets(block_sizes)
    doc_offsets = block_offsets[arrays.counts_to_offsets(block_counts)]
    relative_starts = (
        block_offsets[:-1] - np.repeat(doc_offsets[:-1], block_counts)
    ).astype(np.int32)
    return {
        "blocks": _to_binary_array(data, doc_offsets),
        "block_starts": arrays.to_list_array(relative_starts, block_counts),
    }


def write_tokens(
    docs: DataFrame, path: str, tokenizer_path: str, eos_id: int, percentile: int = 90
) -> None:
    """Tokenize each text with the file at `tokenizer_path`, append `eos_id` and write a new corpus.

    Each block is packed at the bit width that fits `percentile` percent of its ids. Texts are not
    truncated; a null or empty text encodes to just `eos_id`. Every row is written, including
    duplicates. Null ids sort first, and rows with the same id are ordered by text hash. Other
    columns are dropped. Empty input gives an empty corpus. An existing corpus is never overwritten.
    """
    if not 0 < percentile <= 100:
        raise ValueError(
            f"percentile must be above 0 and at most 100, not {percentile}"
        )
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_broadcast = spark.sparkContext.broadcast(file.read())
    get_encoder = cache_per_worker(spark, lambda: Encoder(tokenizer_broadcast.value))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            for texts in arrays.iter_text_slices(batch["text"]):
                rows = batch.slice(0, len(texts))
                batch = batch.slice(len(texts))
                ids, lengths = get_encoder().encode(texts, eos_id)
                offsets = tokens_written + arrays.counts_to_offsets(lengths)
                tokens_written = offsets[-1]
                yield pa.record_batch(
                    {"doc_id": rows["doc_id"], "shard": rows["shard"]}
                    | {"offset": offsets[:-1], "n_tokens": lengths}
                    | _pack_token_ids(ids, lengths, percentile)
                )

    # Break ties by input partition so heavily duplicated rows spread across shards, avoiding skew.
    sorted_df = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.xxhash64("text").alias("text_hash"),
        F.spark_partition_id().alias("origin"),
    ).orderBy("doc_id", "text_hash", "origin")
    shards_df = sorted_df.select(
        "doc_id", F.spark_partition_id().alias("shard"), "text"
    )
    shards_df.mapInArrow(encode_partition, SHARD_SCHEMA).write.parquet(
        f"{path}/shards", compression="none"
    )

    written_df = spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")
    totals_df = written_df.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    totals_df.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{path}/index"
    )


def _unpack_token_ids(blocks: pa.Array, block_starts: pa.Array) -> pa.Array:
    chunks, rows_read = [pa.array([], pa.binary())], 0
    for packed in arrays.iter_text_slices(blocks):
        relative_starts = block_starts.slice(rows_read, len(packed))
        rows_read += len(packed)
        block_counts = pc.list_value_length(relative_starts).to_numpy()
        doc_offsets = arrays.counts_to_offsets([len(row) for row in packed.rows])[:-1]
        ids, ids_per_block = pfor.decode(
            np.frombuffer(b"".join(packed.rows), np.uint8),
            np.repeat(doc_offsets, block_counts)
            + pc.list_flatten(relative_starts).to_numpy(),
        )
        chunks.append(
            _to_binary_array(
                ids,
                4
                * arrays.counts_to_offsets(ids_per_block)[
                    arrays.counts_to_offsets(block_counts)
                ],
            )
        )
    return pa.concat_arrays(chunks)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus as one row per document: `doc_id`, `start`, `n_tokens` and `token_ids`.

    `start` is the document's token offset in the corpus. `token_ids` holds little-endian unsigned
    32-bit integers, readable with `numpy.frombuffer(token_ids, "<u4")`. Filtering on `doc_id`
    enables file skipping.
    """
    index_df = broadcast_if_small(
        spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")
    )
    shards_df = spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")
    return shards_df.join(index_df, "shard").select(
        "doc_id",
        (F.col("shard_start") + F.col("offset")).alias("start"),
        "n_tokens",
        F.arrow_udf(_unpack_token_ids, "binary")("blocks", "block_starts").alias(
            "token_ids"
        ),
    )
