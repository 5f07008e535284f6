"""Remove boilerplate lines with an incrementally built index, using only Spark SQL.

The index is a set of runs, as in a log-structured merge (LSM) tree. Each run stores line hashes and
their document counts, bucketed and sorted by hash, so a sort-merge join shuffles only the other
side. Each batch is anti-joined against hashes that already meet the threshold in a run, and the
rest is written as a level-0 run. A full level is compacted into a single run at the next level.
"""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from econpulse.llm.columns import document_key, let, join_as_struct, flatten_struct
from econpulse.operators.joins import allow_skew_split
from econpulse.session import make_work_dir_path
from econpulse.sources import folders

_RUN_SCHEMA = "hash binary, n_docs long"
_WHITESPACE = " \t\n\v\f\r"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _split_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def hash_lines(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Return one row per line with its document `key`, `position` and content `hash`.

    ASCII whitespace is trimmed and ASCII letters are lowercased before hashing. Lines shorter than
    `min_chars` code points after trimming are skipped, so they are never removed.
    """
    lines = docs.select(document_key().alias("key"), _split_lines().alias("lines"))
    lines = lines.select("key", F.posexplode("lines").alias("position", "line"))
    content = F.btrim("line", F.lit(_WHITESPACE))
    digest = F.unhex(
        F.md5(F.translate(content, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()))
    )
    lines = lines.filter(F.length(content) >= min_chars)
    return lines.select("key", "position", digest.alias("hash"))


@dataclass(frozen=True)
class Run:
    """An index run with the counts for batches `first` to `last`, stored in `buckets` buckets."""

    level: int
    first: int
    last: int
    buckets: int

    @property
    def name(self) -> str:
        return f"run-{self.level}-{self.first}-{self.last}-{self.buckets}"

    def replaces(self, other: "Run") -> bool:
        return self.level > other.level and self.first <= other.first <= self.last


class LineIndex:
    """A persistent index of each line's document frequency, exact up to `min_docs`.

    All state is stored in `folder` and each run is committed by an atomic rename, so an interrupted
    job can be restarted. Only one writer is supported at a time, and `min_docs` must not change.
    Runs superseded by compaction are ignored and left to the folder's retention policy.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_docs: int = 10, fanout: int = 3
    ):
        if min_docs < 1 or fanout < 2:
            raise ValueError(
                f"min_docs must be at least 1 and fanout 2, not {min_docs} and {fanout}"
            )
        self.spark = spark
        self.folder = folders.qualify_path(spark, folder)
        self.min_docs, self.fanout = min_docs, fanout

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first."""
        names = folders.names(self.spark, f"{self.folder}/run-*")
        stored_runs = [Run(*map(int, name.split("-")[1:])) for name in names]
        active_runs = [
            run
            for run in stored_runs
            if not any(other.replaces(run) for other in stored_runs)
        ]
        return sorted(active_runs, key=lambda run: run.first)

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Index the `hash_lines` output for new documents, if `batch_id` exceeds all earlier ids."""
        runs = self.runs()
        if not runs or batch_id > runs[-1].last:
            shuffle_partitions = int(
                self.spark.conf.get("spark.sql.shuffle.partitions")
            )
            new_run = Run(
                0, batch_id, batch_id, runs[0].buckets if runs else shuffle_partitions
            )
            counts = lines.groupBy("hash").agg(F.count_distinct("key").alias("n_docs"))
            counts = counts.repartition(new_run.buckets, "hash")
            for run in runs:
                common_hashes = self._read(run).filter(F.col("n_docs") >= self.min_docs)
                counts = counts.join(common_hashes.hint("merge"), "hash", "left_anti")
            self._write(counts, new_run)
        self._compact()

    def common_lines(self) -> DataFrame:
        """Return the `hash` of every line seen in at least `min_docs` documents."""
        return (
            self._merged(self.runs())
            .filter(F.col("n_docs") >= self.min_docs)
            .select("hash")
        )

    def _compact(self) -> None:
        while len(latest_runs := self.runs()[-self.fanout :]) == self.fanout:
            oldest, newest = latest_runs[0], latest_runs[-1]
            if oldest.level != newest.level:
                return
            compacted_run = Run(
                oldest.level + 1, oldest.first, newest.last, oldest.buckets
            )
            self._write(self._merged(latest_runs), compacted_run)

    def _merged(self, runs: list[Run]) -> DataFrame:
        if not runs:
            return self.spark.sql("SELECT X'' AS hash, 0L AS n_docs LIMIT 0")
        # Read as plain Parquet: Spark 4.1 incorrectly treats a union of bucketed scans as
        # partitioned by hash, so it would not aggregate the counts across runs.
        paths = [f"{self.folder}/{run.name}" for run in runs]
        counts = self.spark.read.schema(_RUN_SCHEMA).parquet(*paths)
        counts = counts.repartition(runs[0].buckets, "hash")
        return counts.groupBy("hash").agg(F.sum("n_docs").alias("n_docs"))

    def _read(self, run: Run) -> DataFrame:
        # Spark reads bucketing metadata only from the catalog. The plan stays valid after the drop.
        table = f"line_run_{uuid.uuid4().hex}"
        location = f"{self.folder}/{run.name}".replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (hash) "
            f"SORTED BY (hash) INTO {run.buckets} BUCKETS LOCATION '{location}'"
        )
        counts = self.spark.table(table).select("hash", "n_docs")
        self.spark.sql(f"DROP TABLE {table}")
        return counts

    def _write(self, counts: DataFrame, run: Run) -> None:
        table = f"line_run_{uuid.uuid4().hex}"
        staging_path = f"{self.folder}/staging/{table}"
        writer = counts.write.bucketBy(run.buckets, "hash").sortBy("hash")
        writer.saveAsTable(table, format="parquet", path=staging_path)
        self.spark.sql(f"DROP TABLE {table}")
        folders.rename_atomically(self.spark, staging_path, f"{self.folder}/{run.name}")


def strip_lines(docs: DataFrame, lines: DataFrame, index: LineIndex) -> DataFrame:
    """Remove the index's current common lines from `docs`, given their `hash_lines` output."""
    dropped_df = lines.join(allow_skew_split(index.common_lines()), "hash", "left_semi")
    dropped_df = dropped_df.groupBy("key").agg(
        F.sort_array(F.collect_set("position")).alias("positions")
    )
    # Hash join: the positions are far smaller than the texts, which a merge join would have to sort.
    joined_df, struct_col = join_as_struct(
        docs, document_key(), dropped_df.hint("shuffle_hash")
    )
    positions = F.coalesce(F.col(struct_col).positions, F.array().cast("array<int>"))

    def drop_lines(doc_lines: Column) -> Column:
        starts = F.array_prepend(
            F.transform(positions, lambda position: position + 1), 0
        )
        ends = F.array_append(positions, F.size(doc_lines))
        retained_slices = F.zip_with(
            starts, ends, lambda start, end: F.slice(doc_lines, start + 1, end - start)
        )
        return F.struct(
            F.array_join(F.flatten(retained_slices), "\n").alias("text"),
            F.size(doc_lines).cast("long").alias("n_lines"),
            F.size(positions).cast("long").alias("n_dropped"),
        )

    return flatten_struct(joined_df, let(_split_lines(), drop_lines)).drop(struct_col)


def _split_into_batches(
    lines: DataFrame, n_batches: int
) -> tuple[DataFrame, Iterable[DataFrame]]:
    """Write the lines once, hash-partitioned by document; return all lines and each batch."""
    path = make_work_dir_path(lines.sparkSession, "line-batches")
    batched_df = lines.withColumn("batch", F.pmod(F.hash("key"), F.lit(n_batches)))
    batched_df.write.partitionBy("batch").parquet(path)
    stored_df = lines.sparkSession.read.schema(batched_df.schema).parquet(path)
    return stored_df, [
        stored_df.filter(F.col("batch") == batch_id) for batch_id in range(n_batches)
    ]


def remove_common_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, batches: int = 4
) -> DataFrame:
    """Remove lines that occur in at least `min_docs` documents from every `text`.

    Adds `n_lines` (the count before removal) and `n_dropped`. The whole corpus is loaded into a new
    index before any line is removed, so the result does not depend on the number of `batches`.

    Null or empty text counts as one empty line and is returned as an empty string, as is text with
    every line removed. Documents are keyed by id and text together, with a null id treated as an
    ordinary value. Duplicate rows therefore count once, and each copy gets the same result.
    """
    index = LineIndex(
        docs.sparkSession, make_work_dir_path(docs.sparkSession, "line-index"), min_docs
    )
    lines, batch_dfs = _split_into_batches(hash_lines(docs, min_chars), batches)
    for batch_id, batch_df in enumerate(batch_dfs):
        index.add(batch_df, batch_id)
    return strip_lines(docs, lines, index)
