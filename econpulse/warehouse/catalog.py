"""Publish warehouse tables and views to Spark's SQL catalog and keep them in sync on every write."""

from __future__ import annotations

from functools import partial
from importlib.resources import files
from typing import TYPE_CHECKING

from pyspark.sql import SparkSession

from econpulse.schemas import WAREHOUSE_TABLES, TableSpec
from econpulse.session import run_concurrently
from econpulse.sources import folders

if TYPE_CHECKING:
    from econpulse.warehouse.store import Warehouse

NAMESPACES = ("core", "auth", "analytics")

VIEWS = (
    "monthly_long_view",
    "monthly_region_wide_view",
    "user_permissions_view",
    "user_access_summary_view",
    "user_login_view",
)

# A namespace's comment identifies the warehouse that owns it. Working copies add this prefix.
_WORKING_COPY_PREFIX = "working copy of an "


class NamespaceInUseError(RuntimeError):
    """Raised when a namespace has another owner. Publish the warehouse under a different prefix."""


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _location_clause(spark: SparkSession, path: str) -> str:
    """Build an absolute LOCATION clause; the catalog resolves relative paths in its own directory."""
    return f"LOCATION {_quote_sql_string(folders.qualify_path(spark, path))}"


def _namespace_location(warehouse: Warehouse, namespace: str) -> str:
    """Return the namespace's directory. It holds no data, as dropping the namespace deletes it."""
    return f"{warehouse.folder}/catalog/{namespace}"


def _ownership_comment(warehouse: Warehouse) -> str:
    prefix = _WORKING_COPY_PREFIX if warehouse.is_working_copy else ""
    return f"{prefix}econpulse warehouse at {folders.qualify_path(warehouse.spark, warehouse.folder)}"


def _get_namespace_comment(spark: SparkSession, namespace: str) -> str | None:
    """Return the namespace's comment, or None if the namespace does not exist."""
    if not spark.catalog.databaseExists(namespace):
        return None
    return spark.catalog.getDatabase(namespace).description or ""


def _is_namespace_available(warehouse: Warehouse, namespace: str) -> bool:
    owner = _get_namespace_comment(warehouse.spark, namespace)
    return (
        owner is None
        or owner.startswith(_WORKING_COPY_PREFIX)
        or owner == _ownership_comment(warehouse)
    )


def _claim_namespace(warehouse: Warehouse, namespace: str) -> None:
    spark = warehouse.spark
    location = _location_clause(spark, _namespace_location(warehouse, namespace))
    folders.create(spark, _namespace_location(warehouse, namespace))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` {location}")
    spark.sql(
        f"COMMENT ON NAMESPACE `{namespace}` IS {_quote_sql_string(_ownership_comment(warehouse))}"
    )
    spark.sql(f"ALTER DATABASE `{namespace}` SET {location}")


def _update_table_location(
    warehouse: Warehouse, spec: TableSpec, namespace: str
) -> None:
    spark = warehouse.spark
    table = f"`{namespace}`.{spec.name}"
    location = _location_clause(spark, warehouse.stored(spec).location())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({spec.schema}) USING parquet "
        f"OPTIONS (recursiveFileLookup 'true') {location}"
    )
    spark.sql(f"ALTER TABLE {table} SET {location}")
    spark.sql(f"REFRESH TABLE {table}")


def refresh_published_table(warehouse: Warehouse, spec: TableSpec) -> None:
    """Point the catalog at the table's current files in every namespace it is published to."""
    for namespace in folders.names(
        warehouse.spark, _namespace_location(warehouse, f"*{spec.namespace}")
    ):
        if _get_namespace_comment(warehouse.spark, namespace) == _ownership_comment(
            warehouse
        ):
            _update_table_location(warehouse, spec, namespace)


def publish_catalog(warehouse: Warehouse, prefix: str = "") -> None:
    """Register the tables in the `core` and `auth` namespaces and the views in `analytics`.

    `prefix` is prepended to the namespace names so that several warehouses can share a catalog.
    Raises `NamespaceInUseError` if a namespace has another owner, unless that is a working copy.
    Later writes through this catalog are visible in its tables and views on the next read.
    """
    spark = warehouse.spark
    namespaces = {name: f"{prefix}{name}" for name in NAMESPACES}
    if conflicts := [
        name
        for name in namespaces.values()
        if not _is_namespace_available(warehouse, name)
    ]:
        raise NamespaceInUseError(
            f"{conflicts} exist and do not belong to {warehouse.folder}"
        )
    run_concurrently(
        spark, *[partial(warehouse.take_over, spec) for spec in WAREHOUSE_TABLES]
    )
    for namespace in namespaces.values():
        _claim_namespace(warehouse, namespace)
    for spec in WAREHOUSE_TABLES:
        _update_table_location(warehouse, spec, namespaces[spec.namespace])
    quoted = {name: f"`{namespace}`" for name, namespace in namespaces.items()}
    for view in VIEWS:
        query = (
            (files(__package__) / "views" / f"{view}.sql").read_text().format(**quoted)
        )
        spark.sql(f"CREATE OR REPLACE VIEW {quoted['analytics']}.{view} AS {query}")


def register_views(spark: SparkSession, prefix: str = "") -> None:
    """Register the five published views as temp views, so they can be queried by unqualified name."""
    for view in VIEWS:
        spark.sql(
            f"CREATE OR REPLACE TEMP VIEW {view} AS SELECT * FROM `{prefix}analytics`.{view}"
        )
