"""Warehouse initialization: create tables, insert seed rows and publish to the SQL catalog."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from econpulse.operators.relational import (
    Lookup,
    insert_if_absent,
    resolve_keys,
    union_all,
)
from econpulse.schemas import (
    AGENCIES,
    INDICATORS,
    REGIONS,
    ROLES,
    WAREHOUSE_TABLES,
    TableSpec,
)
from econpulse.session import run_concurrently
from econpulse.sources.tables import Tables
from econpulse.warehouse.catalog import publish_catalog
from econpulse.warehouse.store import Warehouse

# Seed data for every warehouse. The first tuple of each table holds the column names.
SEED_ROWS = {
    REGIONS: [
        ("region_code", "region_name", "region_type"),
        ("US", "United States", "country"),
        ("EU", "European Union", "continent"),
        ("IT", "Italy", "country"),
        ("GLB", "Global", "continent"),
        ("APAC", "Asia-Pacific", "continent"),
        ("ME", "Middle East", "continent"),
        ("LATAM", "Latin America", "continent"),
    ],
    AGENCIES: [
        ("agency_code", "agency_name", "region_code"),
        ("FRED", "Federal Reserve Economic Data", "US"),
        ("EUROSTAT", "Eurostat", "EU"),
    ],
    INDICATORS: [
        ("indicator_code", "indicator_name", "unit"),
        ("CPIAUCSL", "Consumer Price Index for All Urban Consumers", "Index"),
        ("UNRATE", "Unemployment Rate", "%"),
        ("FEDFUNDS", "Effective Federal Funds Rate", "%"),
        ("INDPRO", "Industrial Production Index", "Index"),
    ],
    ROLES: [
        ("role_name", "description"),
        (
            "admin",
            "Sees indicators, news and assets, everywhere or in the regions granted",
        ),
        ("general", "Sees indicators and news"),
        ("company", "Sees indicators, news and the assets of the companies granted"),
    ],
}


def insert_missing_seeds(warehouse: Warehouse, spec: TableSpec) -> None:
    """Insert the table's `SEED_ROWS` that do not exist yet."""
    columns, *rows = SEED_ROWS[spec]
    seeds = warehouse.spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(columns, row), place=index) for index, row in enumerate(rows)]
        )
    )
    if spec is AGENCIES:
        seeds = resolve_keys(
            seeds, Lookup(warehouse.regions, "region_code", "region_id")
        )
    missing = insert_if_absent(seeds, warehouse.read_table(spec), spec.unique[0])
    warehouse.insert(spec, missing, ["place"])


def _initialize_tables(warehouse: Warehouse, *specs: TableSpec) -> None:
    for spec in specs:
        warehouse.take_over(spec)
        if spec in SEED_ROWS:
            insert_missing_seeds(warehouse, spec)


def create_warehouse(warehouse: Warehouse, prefix: str = "") -> None:
    """Create the ten tables from the source data, add missing seed rows and publish the catalog."""
    independent_specs = [
        spec for spec in WAREHOUSE_TABLES if spec not in (REGIONS, AGENCIES)
    ]
    run_concurrently(
        warehouse.spark,
        partial(_initialize_tables, warehouse, REGIONS, AGENCIES),
        *[partial(_initialize_tables, warehouse, spec) for spec in independent_specs],
    )
    publish_catalog(warehouse, prefix)


def count_table_rows(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Return the row count of each warehouse table, read through the SQL catalog."""
    return union_all(
        spark.table(f"`{prefix}{spec.namespace}`.{spec.name}").agg(
            F.lit(spec.namespace).alias("namespace"),
            F.lit(spec.name).alias("table_name"),
            F.count("*").alias("row_count"),
        )
        for spec in WAREHOUSE_TABLES
    )


def warehouse_bootstrap(
    spark: SparkSession, folder: str, location: str | None = None, prefix: str = ""
) -> DataFrame:
    """Create a warehouse from `folder` and return the row count of each table.

    It is published to the `core`, `auth` and `analytics` namespaces. Without a `location`, it is
    created as a working copy that replaces any previous one.
    """
    tables = Tables(spark, folder)
    warehouse = (
        Warehouse(spark, location, tables) if location else Warehouse.copy_of(tables)
    )
    create_warehouse(warehouse, prefix)
    return count_table_rows(spark, prefix)
