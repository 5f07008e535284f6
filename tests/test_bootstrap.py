"""Tests for bootstrapping a warehouse and querying it through the SQL catalog."""

import os

import pytest
from pyspark.sql import functions as F

from econpulse.plans.accounts import build_user_permissions
from econpulse.reports import discover_reports
from econpulse.schemas import NEWS, WAREHOUSE_TABLES
from econpulse.warehouse import bootstrap, catalog
from econpulse.warehouse.administration import delete_users
from econpulse.warehouse.store import Warehouse
from tests.comparison import (
    assert_dataframes_equal,
    collect_sorted_rows,
    collect_sorted_values,
)

PREFIX = "main_"


@pytest.fixture(scope="module")
def warehouse(spark, odd, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("warehouse"), odd)
    bootstrap.create_warehouse(warehouse, PREFIX)
    return warehouse


def test_missing_seed_rows_are_appended_after_existing_rows(warehouse):
    seeded_df = warehouse.regions.filter("region_id > 5")
    codes = ["EU", "IT", "APAC", "ME", "LATAM"]
    assert collect_sorted_rows(seeded_df, "region_id", "region_code") == list(
        enumerate(codes, 6)
    )
    agencies_df = warehouse.agencies.filter("agency_id > 6")
    expected = [(7, "FRED", 3), (8, "EUROSTAT", 6)]
    assert (
        collect_sorted_rows(agencies_df, "agency_id", "agency_code", "region_id")
        == expected
    )
    roles = collect_sorted_rows(warehouse.roles, "role_id", "role_name")
    assert roles == [(1, "admin"), (2, "general"), (3, "company")]


def test_bootstrap_is_idempotent(spark, warehouse):
    def list_loads():
        return [warehouse.stored(spec).loads() for spec in WAREHOUSE_TABLES]

    loads_before = list_loads()
    counts_before = collect_sorted_rows(bootstrap.count_table_rows(spark, PREFIX))
    bootstrap.create_warehouse(warehouse, PREFIX)
    assert (
        list_loads(),
        collect_sorted_rows(bootstrap.count_table_rows(spark, PREFIX)),
    ) == (loads_before, counts_before)


def test_catalog_views_match_dataframe_views(spark, warehouse):
    expected = {
        name: discover_reports()[name](spark, warehouse.folder)
        for name in catalog.VIEWS
    }
    expected["user_permissions_view"] = build_user_permissions(
        warehouse.grants,
        warehouse.users,
        warehouse.companies,
        warehouse.regions,
        warehouse.roles,
    )
    for name, expected_df in expected.items():
        assert_dataframes_equal(spark.table(f"{PREFIX}analytics.{name}"), expected_df)


def test_deleted_user_is_immediately_removed_from_login_view(spark, warehouse):
    def get_user_ids(view: str) -> list[int]:
        query = f"SELECT user_id FROM {view} WHERE username = :name"
        return collect_sorted_values(spark.sql(query, {"name": "user20"}), "user_id")

    catalog.register_views(spark, PREFIX)
    views = (f"{PREFIX}analytics.user_login_view", "user_login_view")
    assert list(map(get_user_ids, views)) == [[20], [20]]
    delete_users(
        Warehouse(spark, warehouse.folder), warehouse.users.filter("user_id = 20")
    )
    assert list(map(get_user_ids, views)) == [[], []]


def test_catalog_reflects_appends_and_updates_with_relative_path(spark, odd, tmp_path):
    warehouse = Warehouse(spark, os.path.relpath(tmp_path / "it's here"))
    catalog.publish_catalog(warehouse, "relative_")
    renamed_df = odd.news.filter("year(news_date) = 2021").withColumn(
        "title", F.lit("Renamed")
    )
    for write, df in (
        (warehouse.append_table, odd.news),
        (warehouse.update_table, renamed_df),
    ):
        write(NEWS, df)
        assert_dataframes_equal(spark.table("relative_core.daily_news"), warehouse.news)
    assert warehouse.news.count() == odd.news.count()
    assert warehouse.news.filter("title = 'Renamed'").count() == renamed_df.count() > 0


def test_publish_catalog_rejects_namespaces_in_use(spark, warehouse, odd):
    spark.sql("CREATE DATABASE foreign_auth")
    for prefix in (PREFIX, "foreign_"):
        with pytest.raises(catalog.NamespaceInUseError, match=f"{prefix}auth"):
            catalog.publish_catalog(Warehouse.copy_of(odd), prefix)
