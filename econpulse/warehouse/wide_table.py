"""The wide monthly view, materialized and refreshed incrementally."""

from collections.abc import Sequence
from datetime import MAXYEAR, date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from econpulse.functions.dates import month_start
from econpulse.operators.joins import broadcast_if_small, prefilter_keys_by_batch
from econpulse.operators.relational import (
    filter_regions,
    first_per_key,
    insert_if_absent,
)
from econpulse.plans.views import (
    REGION_COLUMNS,
    REGION_MONTH_KEY,
    WIDE_COLUMNS,
    build_monthly_wide,
    filter_observations_by_region,
    get_view_inputs,
    build_wide_from_changes,
    with_mom_change,
)
from econpulse.schemas import (
    MACRO,
    NEWS,
    OBSERVATION_KEY,
    REGIONS,
    STORED_SERIES_KEY,
    TableSpec,
)
from econpulse.session import run_concurrently, materialize
from econpulse.sources.stored import KeyedTable
from econpulse.warehouse.store import Warehouse

WIDE_SCHEMA = ", ".join(
    [
        "month_date date",
        *[f"{name} {REGIONS.field(name).type}" for name in REGION_COLUMNS],
        "avg_monthly_sentiment double",
        *[f"{name} double" for names in WIDE_COLUMNS.values() for name in names],
    ]
)


def find_affected_rows(
    late_macro: DataFrame, late_news: DataFrame, macro: DataFrame, agencies: DataFrame
) -> DataFrame:
    """Return the (month, region) keys of the view that are affected by late-arriving rows.

    A late observation is also the baseline for the month-over-month change of its series' next
    stored month, so `macro` must contain the late observations and all subsequent ones.
    """
    late_months = late_macro.groupBy(*STORED_SERIES_KEY).agg(
        F.collect_set("month_date").alias("late_months")
    )
    late_series = macro.join(broadcast_if_small(late_months), list(STORED_SERIES_KEY))
    affected = with_mom_change(late_series).filter(
        F.arrays_overlap("late_months", F.array("month_date", "previous_month"))
    )
    return (
        affected.join(agencies, "agency_id")
        .select(REGION_MONTH_KEY)
        .union(late_news.select(month_start("news_date"), "region_id"))
        .distinct()
    )


def compute_changes_for_months(macro: DataFrame, months: Sequence[date]) -> DataFrame:
    """Return the observations for `months` with their month-over-month changes.

    Between two target months, only the latest row of each series can serve as a baseline, so the
    other rows are dropped before the shuffle.
    """
    is_target = F.col("month_date").isin(list(months))
    later_targets = F.filter(
        F.lit(list(months)), lambda month: month > F.col("month_date")
    )
    candidates = macro.filter(~is_target & (F.col("month_date") < max(months)))
    baselines = first_per_key(
        candidates.withColumn("next_wanted", F.array_min(later_targets)),
        [*STORED_SERIES_KEY, "next_wanted"],
        [F.desc("month_date"), F.desc("record_id")],
    )
    return with_mom_change(
        macro.filter(is_target).unionByName(baselines.drop("next_wanted"))
    ).filter(is_target)


class WideTable:
    """The materialized wide view of a warehouse, stored under its `analytics` folder."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        path = f"{warehouse.folder}/analytics/monthly_region_wide"
        self.table = KeyedTable(warehouse.spark, path, WIDE_SCHEMA, REGION_MONTH_KEY)

    def read(self) -> DataFrame:
        return self.table.read()

    def rebuild(self) -> None:
        self.table.replace(build_monthly_wide(*get_view_inputs(self.warehouse)))

    def apply(self, late_macro: DataFrame, late_news: DataFrame, label: str) -> None:
        """Append a batch's new rows to both fact tables and refresh the materialized view.

        Existing observations and articles are skipped, so replaying a batch is idempotent,
        even under a different label.
        """
        run_concurrently(
            self.warehouse.spark,
            lambda: self._append_new(MACRO, late_macro, OBSERVATION_KEY, label),
            lambda: self._append_new(
                NEWS, late_news, ["article_id", "news_date"], label
            ),
        )
        self.refresh(late_macro, late_news)

    def refresh(self, late_macro: DataFrame, late_news: DataFrame) -> None:
        """Upsert only the view rows affected by the given rows, which must already be stored.

        Observations from other regions are filtered out at scan time, before any shuffle.
        """
        if not self.table.stored.loads():
            self.rebuild()
            return
        warehouse = self.warehouse
        agencies = warehouse.agencies
        regions = warehouse.regions
        indicators = warehouse.indicators
        (first_year,) = late_macro.agg(F.min(F.year("month_date"))).first()
        recent_macro = warehouse.read_table(
            MACRO, years=range(first_year or MAXYEAR, MAXYEAR + 1)
        )
        affected = materialize(
            find_affected_rows(late_macro, late_news, recent_macro, agencies)
        )
        months, region_ids = affected.agg(*map(F.collect_set, REGION_MONTH_KEY)).first()
        if not region_ids:
            return
        news = warehouse.read_table(NEWS, years={month.year for month in months})
        news = filter_regions(
            news.filter(month_start("news_date").isin(months)), region_ids
        )
        macro = warehouse.read_table(MACRO, years=range(max(months).year + 1))
        changes = compute_changes_for_months(
            filter_observations_by_region(macro, agencies, region_ids), months
        )
        rows = build_wide_from_changes(news, changes, agencies, regions, indicators)
        self.table.upsert(rows.join(affected, REGION_MONTH_KEY, "left_semi"))

    def _append_new(
        self, spec: TableSpec, batch: DataFrame, key: Sequence[str], label: str
    ) -> None:
        existing = prefilter_keys_by_batch(
            self.warehouse.in_years_of(spec, batch), batch, key
        )
        new_rows = insert_if_absent(
            batch.select(spec.columns), existing, key, [spec.id_col]
        )
        self.warehouse.append_table(spec, new_rows, label)
