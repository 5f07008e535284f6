"""A Parquet warehouse that assigns surrogate ids and validates constraints before writing."""

import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from econpulse.functions import ColumnOrName
from econpulse.operators.integrity import (
    ALLOWED_VALUE,
    LENGTH,
    REQUIRED,
    apply_defaults,
    check_columns,
    check_references,
    find_key_conflicts,
)
from econpulse.operators.ordering import assign_ids_and_count
from econpulse.operators.relational import union_all
from econpulse.schemas import TableSpec
from econpulse.session import run_concurrently, make_work_dir_path
from econpulse.sources.stored import StoredTable
from econpulse.sources.tables import Tables, derived_columns
from econpulse.warehouse.catalog import refresh_published_table

log = logging.getLogger(__name__)

# Out-of-range values are reported by the audit, but do not fail a load.
ENFORCED_RULES = (REQUIRED, LENGTH, ALLOWED_VALUE)


class IntegrityError(ValueError):
    """Raised when new rows violate a table constraint. No rows are written."""


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a load, along with the `inserted` rows as stored."""

    table_name: str
    input_rows: int
    skipped_rows: int
    inserted_rows: int
    total_rows: int
    first_new_id: int = field(repr=False)
    inserted: DataFrame = field(repr=False)


class Warehouse(Tables):
    """The tables stored under one location. A table that was never written reads as empty.

    With an `origin`, the warehouse is copy-on-write: each table is read from the origin
    until its first write, at which point it is copied.
    """

    def __init__(
        self, spark: SparkSession, location: str, origin: Tables | None = None
    ):
        super().__init__(spark, location)
        self.origin = origin
        self.is_working_copy = False

    @classmethod
    def copy_of(cls, tables: Tables) -> "Warehouse":
        """Create a working copy of `tables` in the shared work directory.

        Another warehouse may replace it in the SQL catalog.
        """
        copy = cls(tables.spark, make_work_dir_path(tables.spark, "warehouse"), tables)
        copy.is_working_copy = True
        return copy

    def take_over(self, spec: TableSpec) -> None:
        """Create the table if it does not exist, copying any rows from the origin."""
        if self._is_at_origin(spec):
            self.replace_table(spec, self.origin.read_table(spec))
        else:
            self.stored(spec).create()

    def append_table(
        self,
        spec: TableSpec,
        rows: DataFrame,
        label: str | None = None,
        *checks: Callable,
    ) -> DataFrame:
        """Atomically append fully populated rows if `checks` pass. Idempotent per `label`."""
        self.take_over(spec)
        appended = self.stored(spec).append(
            _conform_to_schema(rows, spec), label, *checks
        )
        refresh_published_table(self, spec)
        return appended.select(spec.columns)

    def replace_table(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        """Atomically overwrite the table with `rows`."""
        replaced = self.stored(spec).replace(_conform_to_schema(rows, spec))
        refresh_published_table(self, spec)
        return replaced.select(spec.columns)

    def update_table(self, spec: TableSpec, updates: DataFrame) -> None:
        """Atomically upsert rows into a fact table by id.

        Only the affected year partitions are rewritten, so an updated row must keep its date.
        """
        full_rewrite = self._is_at_origin(spec)
        existing = (
            self.read_table(spec) if full_rewrite else self.in_years_of(spec, updates)
        )
        unchanged = existing.join(updates.select(spec.id_col), spec.id_col, "left_anti")
        rows = unchanged.unionByName(updates.select(spec.columns))
        if full_rewrite:
            self.replace_table(spec, rows)
        else:
            self.stored(spec).replace_partitions(_conform_to_schema(rows, spec))
            refresh_published_table(self, spec)

    def record_refused(self, name: str, rejected: DataFrame) -> DataFrame:
        """Overwrite `refused/<name>` with the latest load's rejected rows, and warn if any."""
        table = StoredTable(
            self.spark, f"{self.folder}/refused/{name}", rejected.schema.toDDL()
        )
        recorded = table.replace(rejected)
        if count := table.size_and_largest_id()[0]:
            log.warning(
                "refused %d %s; they are listed in %s", count, name, table.location()
            )
        return recorded

    def size_and_next_id(self, spec: TableSpec) -> tuple[int, int]:
        if self._is_at_origin(spec):
            row_count, max_id = (
                self.read_table(spec).agg(F.count("*"), F.max(spec.id_col)).first()
            )
        else:
            row_count, max_id = self.stored(spec).size_and_largest_id()
        return row_count, (max_id or 0) + 1

    def insert(
        self,
        spec: TableSpec,
        new_rows: DataFrame,
        order_by: Sequence[ColumnOrName],
        offered: DataFrame | None = None,
        rules: Collection[str] = ENFORCED_RULES,
        now: datetime | None = None,
        first_id: int | None = None,
    ) -> LoadReport:
        """Assign defaults and consecutive ids to `new_rows`, then validate and append them.

        `offered` is the unfiltered input, and is only counted for the report. Nothing is appended
        if there are no rows, or if any row violates a unique key, a foreign key or one of `rules`.
        Ids continue from the table's maximum id, unless `first_id` is given.
        """
        (stored_rows, next_id), (numbered, count), input_rows, _ = run_concurrently(
            self.spark,
            lambda: self.size_and_next_id(spec),
            lambda: assign_ids_and_count(new_rows, order_by, "_place", start=0),
            lambda: None if offered is None else offered.count(),
            lambda: self.take_over(spec),
        )
        first_id = next_id if first_id is None else first_id
        with_ids = numbered.withColumn(spec.id_col, F.col("_place") + first_id)
        rows = apply_defaults(with_ids, spec, now).select(spec.columns)
        if count:
            rows = self.append_table(
                spec, rows, None, partial(self.enforce, spec, rows, rules)
            )
        input_rows = count if input_rows is None else input_rows
        report = LoadReport(
            spec.name,
            input_rows,
            input_rows - count,
            count,
            stored_rows + count,
            first_id,
            rows,
        )
        log.info("%s", report)
        return report

    def enforce(
        self, spec: TableSpec, rows: DataFrame, rules: Collection[str] = ENFORCED_RULES
    ) -> None:
        """Raise if appending `rows` would violate a constraint. Existing violations are ignored."""
        violations = (
            union_all(self._breaches(spec, rows, rules))
            .groupBy("rule")
            .count()
            .collect()
        )
        if violations:
            summary = ", ".join(
                f"{rule} ({count} times)" for rule, count in sorted(violations)
            )
            raise IntegrityError(
                f"new rows of {spec.name} break these rules: {summary}"
            )

    def _breaches(
        self, spec: TableSpec, rows: DataFrame, rules: Collection[str]
    ) -> Iterator[DataFrame]:
        def rule_label(kind: str, *columns: str) -> Column:
            return F.lit(f"{kind} {'+'.join(columns)}").alias("rule")

        yield check_columns(rows, spec, rules).select(
            F.concat_ws(" ", "rule_name", "column_name").alias("rule")
        )
        for key in spec.unique:
            stored = (
                self.in_years_of(spec, rows)
                if spec.date_col in key
                else self.read_table(spec)
            )
            conflicts = find_key_conflicts(rows, stored, spec, key)
            yield conflicts.select(rule_label("unique", *key))
        for column in spec.fields:
            if column.parent:
                parents = self.read_table(column.parent)
                orphans = check_references(
                    rows, parents, column.name, column.parent.id_col
                )
                yield orphans.select(rule_label("foreign key", column.name))

    def _is_at_origin(self, spec: TableSpec) -> bool:
        return (
            self.origin is not None
            and not self.stored(spec).exists()
            and self.origin.has(spec)
        )

    def _scan(self, spec: TableSpec) -> DataFrame:
        return (
            self.origin._scan(spec)
            if self._is_at_origin(spec)
            else self.stored(spec).read()
        )


def _conform_to_schema(rows: DataFrame, spec: TableSpec) -> DataFrame:
    typed = rows.select(
        [F.col(column.name).cast(column.type) for column in spec.fields]
    )
    return typed.withColumns(derived_columns(spec))
