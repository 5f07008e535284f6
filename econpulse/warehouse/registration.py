"""Register regions, agencies, indicators and companies by natural key (code or name)."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from econpulse.operators.integrity import apply_defaults, violated_rules
from econpulse.operators.relational import Lookup, insert_if_absent, union_all
from econpulse.schemas import (
    AGENCIES,
    COMPANIES,
    INDICATORS,
    REGIONS,
    WAREHOUSE_TABLES,
    TableSpec,
)
from econpulse.session import run_concurrently, materialize
from econpulse.warehouse.series_load import load_macro
from econpulse.warehouse.store import LoadReport, Warehouse

LOOKUP_TABLES = (REGIONS, AGENCIES, INDICATORS, COMPANIES)


class RegistrationResult(NamedTuple):
    """A lookup table's load `report` and the rejected requests (`refused`) with their `reasons`."""

    report: LoadReport
    refused: DataFrame


def get_next_unused_id(warehouse: Warehouse, spec: TableSpec) -> int:
    """Return the next id above all primary and foreign key values, so no orphan matches a new row."""
    used_ids = [warehouse.read_table(spec, [spec.id_col])] + [
        warehouse.read_table(child, [field.name]).toDF(spec.id_col)
        for child in WAREHOUSE_TABLES
        for field in child.fields
        if field.parent is spec
    ]
    return (union_all(used_ids).agg(F.max(spec.id_col)).first()[0] or 0) + 1


def _register_lookup_rows(
    warehouse: Warehouse, spec: TableSpec, requests: DataFrame, now: datetime | None
) -> RegistrationResult:
    requests, (key,) = requests.distinct(), spec.unique
    if spec is AGENCIES:
        region_lookup = Lookup(warehouse.regions, "region_code", "region_id")
        requests = requests.join(region_lookup.ids(), "region_code", "left")
    reasons = violated_rules(spec.fields[1:])
    validated, first_id = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            apply_defaults(requests, spec, now).withColumn("reasons", reasons)
        ),
        lambda: get_next_unused_id(warehouse, spec),
    )
    is_valid = F.size("reasons") == 0
    new_rows = insert_if_absent(
        validated.filter(is_valid), warehouse.read_table(spec), key
    )
    report = warehouse.insert(spec, new_rows, key, offered=validated, first_id=first_id)
    rejected = warehouse.record_refused(
        f"{spec.name}_requests", validated.filter(~is_valid)
    )
    return RegistrationResult(report, rejected)


def register_lookups(
    warehouse: Warehouse,
    requests: Mapping[TableSpec, DataFrame],
    now: datetime | None = None,
) -> dict[TableSpec, RegistrationResult]:
    """Deduplicate the requested codes and company names, and insert the new ones in key order.

    Requests use their table's schema without the id and may omit optional or defaulted columns.
    An agency references its region by `region_code`, which may be registered in the same run.
    Requests that violate a column constraint or have an unknown region are rejected and recorded.
    """
    if unsupported := [spec.name for spec in requests if spec not in LOOKUP_TABLES]:
        raise ValueError(f"{unsupported} are not lookup tables")
    results = {}
    for specs in ((REGIONS, INDICATORS, COMPANIES), (AGENCIES,)):
        specs = [spec for spec in specs if spec in requests]
        jobs = [
            partial(_register_lookup_rows, warehouse, spec, requests[spec], now)
            for spec in specs
        ]
        results.update(zip(specs, run_concurrently(warehouse.spark, *jobs)))
    return results


def register_and_load(
    warehouse: Warehouse, requests: Mapping[TableSpec, DataFrame], readings: DataFrame
) -> DataFrame:
    """Register lookup rows, load the readings that they unblock, and return the new lookup rows.

    `loaded_rows` counts the observations appended for a new agency or indicator.
    """
    registered = register_lookups(warehouse, requests)
    loaded = load_macro(warehouse, readings).report.inserted

    def summarize_new_rows(spec: TableSpec) -> DataFrame:
        rows = registered[spec].report.inserted
        loaded_count = F.lit(None)
        if spec.id_col in loaded.columns:
            rows = rows.join(loaded.groupBy(spec.id_col).count(), spec.id_col, "left")
            loaded_count = F.coalesce("count", F.lit(0))
        region_id = F.col("region_id") if spec is AGENCIES else F.lit(None)
        return rows.select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.id_col).alias("row_id"),
            F.col(spec.unique[0][0]).alias("natural_key"),
            region_id.cast("bigint").alias("region_id"),
            loaded_count.cast("bigint").alias("loaded_rows"),
        )

    return union_all(map(summarize_new_rows, registered))
