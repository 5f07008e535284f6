"""Tests for warehouse loads: idempotency, recovery and rejected rows. Accounts are synthetic."""

import re
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from econpulse.plans.views_sql import MONTHLY_REGION_WIDE_VIEW
from econpulse.schemas import (
    AGENCIES,
    ASSETS,
    GRANTS,
    INDICATORS,
    MACRO,
    NEWS,
    READINGS,
    REGIONS,
    SCORES,
    USERS,
)
from econpulse.warehouse import administration, refresh
from econpulse.warehouse.loads_sql import FULL_REFRESH
from econpulse.warehouse.news_load import load_news
from econpulse.warehouse.registration import register_and_load, register_lookups
from econpulse.warehouse.series_load import load_macro, merge_macro
from econpulse.warehouse.store import IntegrityError, Warehouse
from econpulse.warehouse.strict_import import import_warehouse, get_quarantine_table
from econpulse.warehouse.wide_table import WideTable
from tests.comparison import (
    assert_matches_sql,
    assert_dataframes_equal,
    collect_sorted_rows,
    collect_sorted_values,
)

DAY = date(2020, 1, 1)
NOW = datetime(2024, 7, 1, 12, tzinfo=UTC)


@pytest.fixture
def warehouse(spark, odd, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path, odd)


def counts(report) -> tuple[int, ...]:
    return (
        report.input_rows,
        report.skipped_rows,
        report.inserted_rows,
        report.total_rows,
    )


def stop(*_, **__):
    raise ConnectionError("stopped")


def test_series_load_reports_rejected_agencies_and_is_idempotent(
    warehouse, odd, caplog
):
    first_load = load_macro(warehouse, odd.readings)
    assert collect_sorted_rows(
        first_load.refused, "agency_code", "agency_known", "unknown_indicators"
    ) == [
        (' A,"1" ', False, []),
        ("A\n8", False, []),
        ("A5", True, ["UNRATE ", "unrate"]),
        ("A7", False, []),
    ]
    (rejected_path,) = re.findall(
        r"refused 4 agencies; they are listed in (\S+)", caplog.text
    )
    assert_dataframes_equal(
        warehouse.spark.read.parquet(f"{rejected_path}/*"), first_load.refused
    )
    input_rows, _, inserted_rows, total_rows = counts(first_load.report)
    assert (
        inserted_rows > 0
        and total_rows == odd.macro.count() + inserted_rows == warehouse.macro.count()
    )

    loads_before = warehouse.stored(MACRO).loads()
    assert counts(load_macro(warehouse, odd.readings).report) == (
        input_rows,
        input_rows,
        0,
        total_rows,
    )
    assert warehouse.stored(MACRO).loads() == loads_before


def test_merge_is_idempotent(warehouse, odd):
    merged_df = merge_macro(warehouse, odd.readings)
    assert_dataframes_equal(warehouse.macro, merged_df.select(MACRO.columns))
    assert set(
        collect_sorted_values(merge_macro(warehouse, odd.readings), "merge_action")
    ) == {"unchanged"}
    assert warehouse.stored(MACRO).version() == 1


def test_merge_rewrites_only_changed_year_partitions(warehouse, odd, frame, tmp_path):
    warehouse.take_over(MACRO)
    readings_df = frame(
        READINGS,
        [("A1", "UNRATE", date(year, 6, 1), 1.25, NOW) for year in (2010, 2021)],
    )
    merged_df = merge_macro(warehouse, readings_df)
    changed_df = merged_df.filter("merge_action <> 'unchanged'")
    assert collect_sorted_values(changed_df, "merge_action") == ["inserted", "updated"]
    assert_dataframes_equal(warehouse.macro, merged_df.select(MACRO.columns))
    rewritten_partitions = tmp_path.glob(f"core/{MACRO.name}/v000002/*/year=*")
    assert sorted(path.name for path in rewritten_partitions) == [
        "year=2010",
        "year=2021",
    ]
    max_id = collect_sorted_values(odd.macro, "record_id")[-1]
    assert warehouse.size_and_next_id(MACRO) == (odd.macro.count() + 1, max_id + 2)


def test_rejected_agency_loads_after_codes_are_registered(warehouse, frame):
    readings_df = frame(READINGS, [("NEW", "GDP", DAY, 1.0, NOW)])
    assert load_macro(warehouse, readings_df).report.inserted_rows == 0
    agencies = [
        ("NEW", "New", "NO"),
        ("NEW", "New", "NO"),
        ("A1", "Old", "NO"),
        ("LOST", "Lost", "MARS"),
    ]
    requests = {
        REGIONS: frame(
            "region_code string, region_name string, region_type string",
            [("NO", "Norway", "country"), ("MARS", "Mars", "planet")],
        ),
        AGENCIES: frame(
            "agency_code string, agency_name string, region_code string", agencies
        ),
        INDICATORS: frame(
            "indicator_code string, indicator_name string", [("GDP", "Output")]
        ),
    }

    assert collect_sorted_rows(register_and_load(warehouse, requests, readings_df)) == [
        ("indicators", 100, "GDP", None, 1),
        ("source_agencies", 100, "NEW", 100, 1),
        ("source_regions", 100, "NO", None, None),
    ]
    rerun = register_lookups(warehouse, requests)
    assert [result.report.inserted_rows for result in rerun.values()] == [0, 0, 0]
    assert collect_sorted_values(rerun[REGIONS].refused, "reasons") == [
        ["allowed_value region_type"]
    ]
    assert collect_sorted_values(rerun[AGENCIES].refused, "agency_code") == ["LOST"]


def test_quarantine_cascades_to_dependent_rows(spark, frame, tmp_path, warehouse):
    agencies = [
        (1, "A", "n" * 201, 1),
        (2, "A", "Twin", 1),
        (3, "B", "Far", 2),
        (4, "C", "Fine", 1),
    ]
    source_tables = {
        MACRO: frame(MACRO, [(1, DAY, 3, 1), (2, DAY, 4, 1), (3, DAY, 4, 1)]),
        AGENCIES: frame(AGENCIES, agencies),
        REGIONS: frame(
            REGIONS, [(1, "US", "US", "country", DAY), (2, "X", "X", "planet", DAY)]
        ),
        INDICATORS: frame(INDICATORS, [(1, "GDP", "Output")]),
    }
    new_warehouse = Warehouse(spark, tmp_path / "new")
    for _ in range(2):
        outcomes = [
            outcome
            for *_, outcome in collect_sorted_rows(
                import_warehouse(new_warehouse, source_tables)
            )
        ]
        assert outcomes == [
            *["loaded"],
            *["reference", "loaded", "duplicate"],
            *["column", "duplicate", "reference", "loaded"],
            *["loaded", "column"],
        ]
    assert collect_sorted_rows(get_quarantine_table(new_warehouse, AGENCIES).read())[
        0
    ] == (*agencies[0], "column", "length agency_name")
    with pytest.raises(ValueError, match="already has rows"):
        import_warehouse(warehouse, source_tables)


def test_news_is_deduplicated_by_title_against_existing_rows_only(
    spark, frame, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.append_table(REGIONS, frame(REGIONS, [(1, "XX")]))
    warehouse.append_table(NEWS, frame(NEWS, [(4, DAY, "Rates Rise"), (7, DAY, None)]))
    titles = [" rates  RISE ", " ", "New", "New", None]
    scores_df = frame(SCORES, [(1, date(2021, 1, 1), title) for title in titles])

    report = load_news(warehouse, scores_df)

    assert counts(report) == (4, 2, 2, 4)
    inserted = collect_sorted_rows(report.inserted, "article_id", "title", "region_id")
    assert inserted == [(8, "New", 1), (9, "New", 1)]
    assert counts(load_news(warehouse, scores_df)) == (4, 4, 0, 4)
    assert len(warehouse.stored(NEWS).loads()) == 2


@pytest.mark.parametrize(
    "bad_row, rule",
    [
        ((date(2030, 1, 1), 1, 1), "unique month_date"),
        ((date(2030, 2, 1), 404, 1), "foreign key agency_id"),
        ((None, 1, 1), "required month_date"),
    ],
)
def test_constraint_violation_aborts_entire_load(warehouse, odd, frame, bad_row, rule):
    schema = "month_date date, agency_id bigint, indicator_id bigint"
    with pytest.raises(IntegrityError, match=rule):
        warehouse.insert(
            MACRO, frame(schema, [(date(2030, 1, 1), 1, 1), bad_row]), ["agency_id"]
        )
    assert warehouse.macro.count() == odd.macro.count()


def test_load_fails_on_existing_key_or_overlong_source_name(warehouse, odd):
    with pytest.raises(IntegrityError, match="unique"):
        warehouse.insert(MACRO, odd.macro.drop("record_id"), ["month_date"])
    with pytest.raises(IntegrityError, match="length source_name"):
        load_news(warehouse, odd.scores, source_name="s" * 101)


def test_interrupted_refresh_completes_on_rerun(spark, warehouse, odd, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(refresh, "load_news", stop)
        refresh.refresh_warehouse(warehouse, odd.readings, odd.scores)

    resumed = refresh.refresh_warehouse(warehouse, odd.readings, odd.scores)
    assert resumed.series.report.inserted_rows == 0 < resumed.news.inserted_rows
    assert resumed.coverage[NEWS.name].total_rows == resumed.news.total_rows
    assert_matches_sql(
        spark.table("monthly_region_wide_view"), FULL_REFRESH, odd.folder
    )

    rerun = refresh.refresh_warehouse(warehouse, odd.readings, odd.scores)
    assert_matches_sql(rerun.wide_view, FULL_REFRESH, odd.folder)


def test_valuations_are_inserted_once_with_load_timestamp(warehouse, frame):
    warehouse.stored(ASSETS).create()
    requests_df = frame(
        "request_id int, asset_name string, region_code string, company_name string, notes string",
        [
            (2, "A", "US", None, "later"),
            (1, "A", None, "acme", "first"),
            (3, "B", "Atlantis"),
        ],
    ).withColumns(
        {
            "as_of_date": F.lit(DAY),
            "requested_at": F.lit(DAY),
            "asset_class": F.lit("Bonds"),
        }
    )

    inserted_df = administration.load_valuations(warehouse, requests_df, NOW).inserted

    columns = (
        "asset_id",
        "region_id",
        "company_id",
        "notes",
        F.col("created_at") == NOW,
    )
    assert collect_sorted_rows(inserted_df, *columns) == [(1, None, 3, "first", True)]
    assert counts(administration.load_valuations(warehouse, requests_df)) == (
        3,
        3,
        0,
        1,
    )

    overlong_df = requests_df.withColumn("asset_name", F.lit("n" * 201))
    with pytest.raises(IntegrityError, match="length asset_name"):
        administration.load_valuations(warehouse, overlong_df, strict=True)


def test_load_grants_skips_invalid_and_duplicate_requests(warehouse, frame):
    warehouse.stored(GRANTS).create()
    requests_df = frame(
        "username string, role_name string, company_name string, region_code string",
        [
            ("user20", "admin", None, "US"),
            ("user20", "admin", None, "us"),
            ("user20", "owner"),
            (None, "admin"),
            ("user10", "general"),
            ("user10", "general"),
        ],
    )
    assert collect_sorted_rows(
        administration.load_grants(warehouse, requests_df, NOW).inserted
    ) == [
        (1, 10, "general", None, None, NOW.date()),
        (2, 20, "admin", None, 3, NOW.date()),
    ]
    assert administration.load_grants(warehouse, requests_df).inserted_rows == 0


def test_import_users_rejects_constraint_violations_with_reasons(warehouse, frame):
    rows = [
        ("USER10 ", "a@x"),
        ("twin", "b@x"),
        ("Twin", "c@x"),
        ("n" * 101, "u1@example.test"),
    ]
    accounts_df = frame(
        "username string, email string", [*rows, ("mute", None), ("New", "d@x")]
    )
    accounts_df = accounts_df.withColumns(
        {"password_hash": F.lit("hash"), "salt": F.lit("salt")}
    )

    report, rejected_df = administration.import_users(warehouse, accounts_df, NOW)

    columns = ("user_id", "username", "is_active", "updated_at")
    assert collect_sorted_rows(report.inserted, *columns) == [
        (60, "New", True, NOW.date())
    ]
    assert dict(collect_sorted_rows(rejected_df, "username", "reasons")) == {
        "USER10 ": ["unique username"],
        "twin": ["unique username"],
        "Twin": ["unique username"],
        "n" * 101: ["length username", "unique email"],
        "mute": ["required email"],
    }
    assert administration.import_users(warehouse, accounts_df).report.inserted_rows == 0


def test_interrupted_user_deletion_does_not_orphan_grants(warehouse, odd, monkeypatch):
    def count_orphaned_grants() -> int:
        return warehouse.grants.join(warehouse.users, "user_id", "left_anti").count()

    to_delete_df = odd.users.filter("user_id < 30")
    orphans_before = count_orphaned_grants()
    side_effects = iter([warehouse.replace_table, stop])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            warehouse, "replace_table", lambda *args: next(side_effects)(*args)
        )
        administration.delete_users(warehouse, to_delete_df)
    assert count_orphaned_grants() == orphans_before

    assert administration.delete_users(warehouse, to_delete_df) == 30
    assert count_orphaned_grants() == orphans_before
    assert administration.delete_users(warehouse, to_delete_df) == 0
    assert warehouse.stored(USERS).version() == 1


def test_late_arriving_rows_update_wide_table_incrementally(warehouse, odd):
    is_late_observation = F.col("record_id") <= 12
    is_late_article = F.col("article_id") <= 10
    warehouse.replace_table(MACRO, odd.macro.filter(~is_late_observation))
    warehouse.replace_table(NEWS, odd.news.filter(~is_late_article))
    wide_table = WideTable(warehouse)
    wide_table.rebuild()
    rows_before = wide_table.read().count()

    for label in ("late", "late", "late again"):
        wide_table.apply(
            odd.macro.filter(is_late_observation),
            odd.news.filter(is_late_article),
            label,
        )
        assert_matches_sql(wide_table.read(), MONTHLY_REGION_WIDE_VIEW, odd.folder)
    assert (warehouse.macro.count(), warehouse.news.count()) == (
        odd.macro.count(),
        odd.news.count(),
    )
    assert (
        0
        < wide_table.table.stored.read().filter("revision = 1").count()
        < rows_before / 4
    )
