"""Test physical plan properties that matter at scale but would go unnoticed on small tables."""

import re
from datetime import date

import pytest

from econpulse.plans import dashboard, features, profiles, views
from econpulse.reports import discover_reports
from econpulse.schemas import MACRO, NEWS, READINGS
from econpulse.settings import DASHBOARD_PERIOD
from econpulse.warehouse.news_load import load_news
from econpulse.warehouse.series_load import load_macro
from econpulse.warehouse.store import Warehouse

READ_ONLY_REPORTS = {
    name: report
    for name, report in discover_reports().items()
    if ".plans." in report.__module__
}

pytestmark = pytest.mark.usefixtures("like_large_tables")


@pytest.fixture
def plan_of(configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return lambda df: df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans_run(spark, plan_of, monkeypatch) -> list[str]:
    """Record the physical plan of every subsequent checkpoint, collect and count call."""
    dataframe_class, plans = type(spark.range(0)), []

    def with_plan_capture(action):
        def wrapper(df):
            plans.append(plan_of(df))
            return action(df)

        return wrapper

    for name in ("checkpoint", "collect", "count"):
        monkeypatch.setattr(
            dataframe_class, name, with_plan_capture(getattr(dataframe_class, name))
        )
    return plans


@pytest.fixture
def warehouse(spark, odd, tmp_path) -> Warehouse:
    warehouse = Warehouse(spark, tmp_path, odd)
    for spec in (MACRO, NEWS):
        warehouse.take_over(spec)
    return warehouse


def find_table_scans(table: str, plans: list[str]) -> list[str]:
    return re.findall(f"FileScan .*/core/{table}/v000001].*", "\n".join(plans))


@pytest.mark.parametrize("name", READ_ONLY_REPORTS)
def test_reports_avoid_python_udfs_and_cross_joins(
    spark, odd_folder, plan_of, plans_run, name
):
    plans_run.append(plan_of(READ_ONLY_REPORTS[name](spark, odd_folder)))
    assert not re.search(
        "Cartesian|NestedLoopJoin|Python|InPandas|InArrow", "".join(plans_run)
    )


def test_single_month_load_prunes_to_one_year_partition(warehouse, frame, plans_run):
    load_macro(warehouse, frame(READINGS, [("A1", "UNRATE", date(2015, 8, 1), 1.0)]))
    scans = find_table_scans(MACRO.name, plans_run)
    assert scans and all(
        re.search(r"PartitionFilters: \[[^]]*2015", scan) for scan in scans
    )


def test_news_load_scans_only_title_key_column(warehouse, odd, plans_run):
    load_news(warehouse, odd.scores)
    scans = find_table_scans(NEWS.name, plans_run)
    assert scans and all("struct<title_key:string>" in scan for scan in scans)


def test_news_feed_prunes_year_partitions_outside_period(warehouse, plan_of):
    (scan,) = find_table_scans(NEWS.name, [plan_of(dashboard.get_news_feed(warehouse))])
    assert re.search(r"PartitionFilters: \[[^]]*>= 2015[^]]*<= 2022", scan)


def test_region_filter_runs_before_window_shuffle(odd, plan_of):
    below_window = plan_of(
        dashboard.get_monthly_wide_rows(odd, DASHBOARD_PERIOD, None)
    ).split("Window [")[1]
    assert re.search(
        "Exchange.*BroadcastHashJoin.*LeftSemi",
        below_window.split("FileScan")[0],
        re.DOTALL,
    )


def test_not_null_filter_on_doubles_is_pushed_down(spark, odd_folder, plan_of):
    plan = plan_of(profiles.approx_indicator_quartiles(spark, odd_folder))
    assert "PushedFilters: [IsNotNull(obs_value)]" in plan


def test_wide_view_prunes_news_scan_to_three_columns(spark, odd_folder, plan_of):
    plan = plan_of(views.monthly_region_wide_view(spark, odd_folder))
    assert "struct<news_date:date,region_id:bigint,sentiment_score:double>" in plan


def test_observations_are_not_reshuffled_for_lookup_joins(spark, odd_folder, plan_of):
    above_window, _ = plan_of(views.enriched_observations(spark, odd_folder)).split(
        "Window ["
    )
    assert "SortMergeJoin" in above_window and "Exchange" not in above_window


def test_period_and_region_filters_are_pushed_down_to_news_scan(odd, plan_of):
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*)", plan_of(dashboard.get_news_feed(odd, regions=[1, 3]))
    )
    assert (
        "GreaterThanOrEqual(news_date,2015-03-15)" in pushed_filters
        and "In(region_id" in pushed_filters
    )


def test_feature_table_filters_and_preaggregates_before_first_of_two_shuffles(
    spark, odd_folder, plan_of
):
    stages = plan_of(features.macro_feature_table(spark, odd_folder)).split("Exchange")
    assert (
        len(stages) == 3
        and "partial_max" in stages[-1]
        and "In(indicator_code" in stages[-1]
    )
