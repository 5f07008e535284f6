"""Test each report expressible in SQL against its reference query on sample and edge-case data."""

import importlib
import pkgutil

import pytest

import econpulse
from econpulse.reports import discover_reports
from tests.comparison import assert_matches_sql

REPORTS = discover_reports()
SQL_BY_REPORT = {
    name.lower(): statement
    for module in pkgutil.walk_packages(econpulse.__path__, "econpulse.")
    if module.name.endswith("_sql")
    for name, statement in vars(importlib.import_module(module.name)).items()
    if name.isupper() and name.lower() in REPORTS
}


@pytest.mark.parametrize("name", sorted(SQL_BY_REPORT))
def test_matches_sql_on_sample_tables(spark, sample_folder, name):
    assert_matches_sql(
        REPORTS[name](spark, sample_folder), SQL_BY_REPORT[name], sample_folder
    )


@pytest.mark.parametrize("name", sorted(SQL_BY_REPORT))
def test_matches_sql_on_edge_case_tables_without_auto_broadcast(
    spark, odd_folder, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_matches_sql(
        REPORTS[name](spark, odd_folder), SQL_BY_REPORT[name], odd_folder
    )


def test_only_approximate_and_model_reports_lack_reference_sql():
    for name in REPORTS.keys() - SQL_BY_REPORT.keys():
        assert name.startswith("approx_") or ".models." in REPORTS[name].__module__
