"""Track the control totals of the published SQL views across a sequence of warehouse writes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from econpulse.schemas import ROLES
from econpulse.session import run_concurrently
from econpulse.sources.tables import Tables
from econpulse.warehouse.administration import get_closed_accounts, delete_users
from econpulse.warehouse.bootstrap import insert_missing_seeds
from econpulse.warehouse.catalog import publish_catalog
from econpulse.warehouse.news_load import load_news
from econpulse.warehouse.series_load import merge_macro
from econpulse.warehouse.store import Warehouse

# Short name -> (view, value column, sentiment column). Control totals sum the absolute values.
MONITORED_VIEWS = {
    "long": ("monthly_long_view", "indicator_value", "avg_monthly_sentiment"),
    "wide": ("monthly_region_wide_view", "cpi_value", "avg_monthly_sentiment"),
    "permissions": ("user_permissions_view", "NULL", "NULL"),
    "access_summary": ("user_access_summary_view", "NULL", "NULL"),
    "login": ("user_login_view", "NULL", "NULL"),
}

_TOTALS_SCHEMA = (
    "view_name string, row_count bigint, value_total double, sentiment_total double"
)


def collect_view_totals(spark: SparkSession, prefix: str = "") -> list[tuple]:
    """Return each view's short name, current row count and control totals."""

    def query_totals(name: str, view: str, value_col: str, sentiment_col: str) -> tuple:
        aggregates = f"count(*), sum(abs({value_col})), sum(abs({sentiment_col}))"
        return (
            name,
            *spark.sql(f"SELECT {aggregates} FROM `{prefix}analytics`.{view}").first(),
        )

    jobs = [
        partial(query_totals, name, *view_config)
        for name, view_config in MONITORED_VIEWS.items()
    ]
    return run_concurrently(spark, *jobs)


def live_warehouse_views(
    spark: SparkSession, folder: str, prefix: str = "live_"
) -> DataFrame:
    """Return the views' control totals initially and after a merge, a news load and a user deletion.

    A working copy is published once, with no explicit refresh between stages.
    """
    tables = Tables(spark, folder)
    warehouse = Warehouse.copy_of(tables)
    insert_missing_seeds(warehouse, ROLES)
    stages = (
        lambda: publish_catalog(warehouse, prefix),
        lambda: merge_macro(warehouse, tables.readings),
        lambda: load_news(warehouse, tables.scores),
        lambda: delete_users(warehouse, get_closed_accounts(warehouse.users)),
    )
    rows = []
    for stage, run_stage in enumerate(stages):
        run_stage()
        rows += [(stage, *totals) for totals in collect_view_totals(spark, prefix)]
    return spark.createDataFrame(rows, f"stage int, {_TOTALS_SCHEMA}")
