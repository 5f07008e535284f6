"""Versioned tables stored as plain Parquet files, with atomic writes.

Each write is staged in `<table>/_staging` and committed by renaming its directory to
`<table>/v000001/load=<label>`. An append adds a load to the latest version; an overwrite creates a
new version. If a version overwrites only some partitions, the rest are read from earlier versions.
Files are never deleted, so running queries are unaffected by writes.

As with Structured Streaming checkpoints, this requires atomic renames and a single writer.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from econpulse.operators.joins import prefilter_by_batch
from econpulse.operators.relational import first_per_key, union_all
from econpulse.session import run_concurrently
from econpulse.sources import folders

LOADS_BEFORE_COMPACTION = 16

# Directory name of a version's first load, for full and partition overwrites respectively.
_WHOLE, _PARTIAL = "load=whole", "load=partial"


@dataclass(frozen=True)
class StoredTable:
    """A table that supports append, full overwrite and overwrite by its integer `partition` column.

    Each load records its net row count and maximum `id_col`, so neither requires a table scan.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str | None = None
    id_col: str | None = None

    def version(self) -> int:
        """Return the latest version number, or 0 before the first write."""
        versions = folders.names(self.spark, f"{self.path}/v{'[0-9]' * 6}")
        return int(versions[-1][1:]) if versions else 0

    def exists(self) -> bool:
        return self.version() > 0

    def location(self) -> str:
        """Return the directory with the current rows, or a glob pattern if they span several."""
        patterns = [
            (
                f"{version}/*/{self.partition}={{{','.join(map(str, active_partitions))}}}"
                if active_partitions
                else version
            )
            for version, active_partitions in self._current().items()
        ]
        if len(patterns) <= 1:
            return self._newest()
        return f"{self.path}/{{{','.join(patterns)}}}"

    def loads(self) -> list[str]:
        """Return the load labels of the latest version."""
        names = folders.names(self.spark, f"{self._newest()}/load=*")
        return [name.removeprefix("load=") for name in names]

    def create(self) -> None:
        folders.create(self.spark, self._newest())

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        version_dfs = []
        for version, active_partitions in self._current().items():
            rows = self._scan(f"{self.path}/{version}")
            version_dfs.append(
                rows.filter(F.col(self.partition).isin(active_partitions))
                if active_partitions
                else rows
            )
        return union_all(version_dfs) if version_dfs else self._no_rows()

    def size_and_largest_id(self) -> tuple[int, int | None]:
        load_stats = [
            name.split("_")[2:]
            for version, _ in self._lineage()
            for name in folders.names(
                self.spark, f"{self.path}/{version}/load=*/_totals_*"
            )
        ]
        max_ids = [int(max_id) for _, max_id in load_stats if max_id != "None"]
        return sum(int(rows_added) for rows_added, _ in load_stats), max(
            max_ids, default=None
        )

    def append(
        self, rows: DataFrame, label: str | None = None, *checks: Callable[[], None]
    ) -> DataFrame:
        """Append rows and return them as stored. A no-op for empty input or an existing label.

        `checks` run concurrently with the staging write. If any raises, nothing is committed.
        """
        load_path = f"{self._newest()}/load={label or 'append-' + uuid.uuid4().hex}"
        if not folders.exists(self.spark, load_path):
            staging_path = self._staging_folder()
            row_count, *_ = run_concurrently(
                self.spark, lambda: self._write(rows, staging_path), *checks
            )
            if not row_count:
                return self._no_rows()
            folders.rename_atomically(self.spark, staging_path, load_path)
        return self._scan(load_path)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table and return the stored rows. `rows` may be derived from this table."""
        staging_path = self._staging_folder()
        self._write(rows, f"{staging_path}/{_WHOLE}")
        return self._scan(self._publish_version(staging_path))

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in `rows`."""
        staging_path = self._staging_folder()
        if self._write(rows, f"{staging_path}/{_PARTIAL}", replacing=self.read()):
            self._publish_version(staging_path)

    def _lineage(self) -> list[tuple[str, set[int]]]:
        """List versions back to the last full overwrite, each with its superseded partitions."""
        lineage, superseded = [], set()
        for version_number in range(self.version(), 0, -1):
            lineage.append((f"v{version_number:06d}", superseded))
            if not (
                overwritten := self._partitions(
                    f"{self.path}/v{version_number:06d}/{_PARTIAL}"
                )
            ):
                break
            superseded = superseded | overwritten
        return lineage

    def _current(self) -> dict[str, list[int] | None]:
        """Map each version with current rows to its active partitions (None means all)."""
        active_by_version = {}
        for version, superseded in self._lineage():
            if not superseded:
                active_by_version[version] = None
            elif (
                active_partitions := self._partitions(f"{self.path}/{version}/load=*")
                - superseded
            ):
                active_by_version[version] = sorted(active_partitions)
        return active_by_version

    def _partitions(self, load_glob: str) -> set[int]:
        names = (
            folders.names(self.spark, f"{load_glob}/{self.partition}=*")
            if self.partition
            else ()
        )
        return {int(name.rpartition("=")[2]) for name in names}

    def _newest(self) -> str:
        return f"{self.path}/v{max(self.version(), 1):06d}"

    def _publish_version(self, staging_path: str) -> str:
        version_path = f"{self.path}/v{self.version() + 1:06d}"
        folders.rename_atomically(self.spark, staging_path, version_path)
        return version_path

    def _staging_folder(self) -> str:
        return f"{self.path}/_staging/{uuid.uuid4().hex}"

    def _write(
        self, rows: DataFrame, load_path: str, replacing: DataFrame | None = None
    ) -> int:
        """Write a load and its `_totals_*` statistics marker, and return the row count."""
        if self.partition:
            rows = rows.hint("rebalance", self.partition)
        rows.write.parquet(load_path, partitionBy=self.partition)
        id_expr = F.col(self.id_col) if self.id_col else F.lit(0)
        row_count, max_id = (
            self._scan(load_path).agg(F.count("*"), F.max(id_expr)).first()
        )
        rows_added = row_count
        if replacing is not None:
            rows_added -= replacing.filter(
                F.col(self.partition).isin(self._partitions(load_path))
            ).count()
        folders.create(self.spark, f"{load_path}/_totals_{rows_added}_{max_id}")
        return row_count

    def _scan(self, folder: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(folder).drop("load")

    def _no_rows(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema).limit(0)


class KeyedTable:
    """A merge-on-read table with one row per key, where upserts write only the changed rows.

    Reads return the latest revision of each key. The table is compacted every
    `LOADS_BEFORE_COMPACTION` upserts to drop superseded rows, so reads do not slow down over time.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.stored = StoredTable(spark, path, f"{schema}, revision int")
        self.keys = keys

    def read(self, batch: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key.

        Passing `batch` prefilters by its keys to reduce the shuffle; other keys may still appear.
        """
        rows = self.stored.read()
        if batch is not None:
            rows = prefilter_by_batch(rows, batch, self.keys)
        if len(self.stored.loads()) > 1:
            rows = first_per_key(rows, self.keys, [F.desc("revision")])
        return rows.drop("revision")

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace rows by key. This operation is idempotent."""
        if len(self.stored.loads()) >= LOADS_BEFORE_COMPACTION:
            self.replace(self.read())
        self.stored.append(rows.withColumn("revision", F.lit(len(self.stored.loads()))))

    def replace(self, rows: DataFrame) -> None:
        self.stored.replace(rows.withColumn("revision", F.lit(0)))
