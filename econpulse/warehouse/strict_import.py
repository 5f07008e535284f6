"""Import a full warehouse with all constraints enforced, quarantining rejected rows."""

import logging
from collections.abc import Mapping
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from econpulse.operators.integrity import (
    violated_rules,
    check_references,
    normalized_key_columns,
)
from econpulse.operators.joins import broadcast_if_small
from econpulse.operators.relational import union_all
from econpulse.schemas import GRANTS, TableSpec
from econpulse.session import run_concurrently, materialize
from econpulse.settings import ROLE_NAMES
from econpulse.sources.stored import StoredTable
from econpulse.warehouse.store import Warehouse

log = logging.getLogger(__name__)

# Rejection categories in priority order. The first that applies becomes the row's outcome.
REJECTION_OUTCOMES = ("column", "duplicate", "reference")

_IMPORT_LABEL = "import"


def get_quarantine_table(warehouse: Warehouse, spec: TableSpec) -> StoredTable:
    """Return the table that stores rejected rows unmodified, with their `outcome` and `reason`."""
    path = f"{warehouse.folder}/quarantine/{spec.name}"
    return StoredTable(
        warehouse.spark, path, f"{spec.schema}, outcome string, reason string"
    )


def _find_duplicate_rows(
    rows: DataFrame, spec: TableSpec, key: tuple[str, ...]
) -> DataFrame:
    """Return rows that share their key with a row that has a lower id. Nulls compare as equal."""
    keyed = rows.select(
        spec.id_col, F.struct(*normalized_key_columns(spec, key)).alias("key")
    )
    key_stats = keyed.groupBy("key").agg(
        F.min(spec.id_col).alias("first_id"), F.count("*").alias("n")
    )
    duplicate_keys = key_stats.filter(F.col("n") > 1).hint("rebalance")
    return keyed.join(duplicate_keys, "key").filter(
        F.col(spec.id_col) > F.col("first_id")
    )


def find_rejected_rows(
    warehouse: Warehouse, spec: TableSpec, rows: DataFrame
) -> DataFrame:
    """Return the id, `outcome` and `reason` of each rejected row. Load parent tables first."""

    def tag_violations(
        invalid_rows: DataFrame, outcome: str, reason: str | None = None
    ) -> DataFrame:
        rank = F.lit(REJECTION_OUTCOMES.index(outcome)).alias("rank")
        reason_col = F.lit(reason).alias("reason") if reason else "reason"
        violation = F.struct(rank, F.lit(outcome).alias("outcome"), reason_col)
        return invalid_rows.select(spec.id_col, violation.alias("fault"))

    # A grant's role name acts as a foreign key to the role table, so it is checked as a reference.
    fields = [field for field in spec.fields if field is not GRANTS.field("role_name")]
    violations = [
        tag_violations(
            rows.withColumn("reason", F.explode(violated_rules(fields))), "column"
        )
    ]
    for key in spec.unique:
        violations.append(
            tag_violations(
                _find_duplicate_rows(rows, spec, key), "duplicate", "+".join(key)
            )
        )
    for field in (field for field in fields if field.parent):
        parents = warehouse.read_table(field.parent)
        orphans = check_references(rows, parents, field.name, field.parent.id_col)
        violations.append(tag_violations(orphans, "reference", field.name))
    if spec is GRANTS:
        unknown_roles = rows.filter(
            ~F.col("role_name").isin(*ROLE_NAMES).eqNullSafe(True)
        )
        violations.append(tag_violations(unknown_roles, "reference", "role_name"))
    first_violation = (
        union_all(violations).groupBy(spec.id_col).agg(F.min("fault").alias("fault"))
    )
    return first_violation.select(spec.id_col, "fault.outcome", "fault.reason")


def _import_table(warehouse: Warehouse, spec: TableSpec, rows: DataFrame) -> None:
    rejected = broadcast_if_small(
        materialize(find_rejected_rows(warehouse, spec, rows))
    )
    quarantine, rows = get_quarantine_table(warehouse, spec), rows.select(spec.columns)
    run_concurrently(
        warehouse.spark,
        lambda: quarantine.append(rows.join(rejected, spec.id_col), _IMPORT_LABEL),
        lambda: warehouse.append_table(
            spec, rows.join(rejected, spec.id_col, "left_anti"), _IMPORT_LABEL
        ),
    )
    n_loaded, n_rejected = (
        table.size_and_largest_id()[0] for table in (warehouse.stored(spec), quarantine)
    )
    log.info(
        "%s: %d delivered, %d loaded, %d refused",
        spec.name,
        n_loaded + n_rejected,
        n_loaded,
        n_rejected,
    )


def import_warehouse(
    warehouse: Warehouse, sources: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Load full tables into an empty warehouse, preserving ids, and return each row's `outcome`.

    A row is rejected if it violates a "column" rule, is a "duplicate" of a row with a lower id, or
    has a "reference" to a row that was not loaded. Parent tables load first, so rejections cascade
    to dependent rows. Each table is written once, so a rerun only completes the missing writes.
    """
    for spec in sources:
        already_imported = _IMPORT_LABEL in warehouse.stored(spec).loads()
        if not already_imported and warehouse.size_and_next_id(spec)[0]:
            raise ValueError(
                f"{spec.name} already has rows; import into an empty warehouse"
            )
    sorter = TopologicalSorter(
        {
            spec: {field.parent for field in spec.fields} & set(sources)
            for spec in sources
        }
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        tasks = [
            partial(_import_table, warehouse, spec, sources[spec]) for spec in ready
        ]
        run_concurrently(warehouse.spark, *tasks)
        sorter.done(*ready)
    return union_all(
        rows.select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.id_col).alias("row_id"),
            "outcome",
        )
        for spec in sources
        for rows in (
            warehouse.read_table(spec).withColumn("outcome", F.lit("loaded")),
            get_quarantine_table(warehouse, spec).read(),
        )
    )
