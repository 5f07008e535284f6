"""Tests that check reports on small synthetic inputs against hand-computed results.

The inputs cover each report's handling of boundary values, ties and nulls.
"""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pytest import approx

from econpulse.reports import discover_reports
from econpulse.schemas import (
    AGENCIES,
    ASSETS,
    COMPANIES,
    GRANTS,
    INDICATORS,
    MACRO,
    NEWS,
    RAW_NEWS,
    READINGS,
    REGIONS,
    SCORES,
    USERS,
)
from econpulse.settings import HEADLINE_CODES
from tests.comparison import collect_sorted_rows
from tests.odd_tables import write_table

REPORTS = discover_reports()
PRICES, JOBLESS, RATE = 1, 2, 3
EARLY, LATE = (datetime(2024, 4, day, tzinfo=UTC) for day in (1, 2))

LOOKUP_DATA = {
    REGIONS: [(1, "A", "Twin"), (2, "B", "Twin"), (3, "G", "Global"), (4, "E", "Eire")],
    AGENCIES: [(1, "b", "", 1), (2, "a", "", 1), (3, "c", "", 1), (4, "d", "", 2)],
    INDICATORS: list(enumerate(HEADLINE_CODES, 1)),
    COMPANIES: [(1, "acme"), (2, "Zed, Inc."), (3, "")],
}

# User 5 is inactive, user 1 has no grants, and no user, company or region has ID 9.
ACCESS_DATA = {
    USERS: [
        (n, f"u{n}", "hash", "salt", f"{n}@example.test", None, None, n != 5)
        for n in range(1, 7)
    ],
    GRANTS: [
        (1, 2, "general", 3, None),
        (2, 2, "general", None, 1),
        (3, 2, "Admin", None, 2),
        (4, 3, "admin", 1, None),
        (5, 4, "admin", 2, 9),
        (6, 4, "company", 1, 9),
        (7, 5, "admin", 9, None),
        (8, 9, "admin", None, None),
        (9, 6, "general", None, 1),
        (10, 6, "company", None, 1),
    ],
}


def day(text: str) -> date:
    return date.fromisoformat(text)


def month(offset: int) -> date:
    """Return the first day of the month `offset` months after January 2020."""
    return date(2020 + offset // 12, offset % 12 + 1, 1)


def observations(*rows: tuple) -> list[tuple]:
    """Build macro rows from (month offset, agency, indicator, value), with IDs starting at 1."""
    return [(n, month(offset), *rest) for n, (offset, *rest) in enumerate(rows, 1)]


def articles(*rows: tuple) -> list[tuple]:
    """Build news rows from (date, region, score, label), with IDs starting at 1."""
    return [
        (n, day(str(news_date)), None, None, *rest)
        for n, (news_date, *rest) in enumerate(rows, 1)
    ]


@pytest.fixture
def report(spark, tmp_path):
    def run(name: str, tables: dict, *columns: str) -> list[tuple]:
        for spec, rows in (LOOKUP_DATA | tables).items():
            write_table(tmp_path, spec, rows)
        return collect_sorted_rows(REPORTS[name](spark, str(tmp_path)), *columns)

    return run


def test_access_scope_audit(report):
    assert report("access_scope_audit", ACCESS_DATA) == [
        (1, "open_by_default", "u1", 0),
        (2, "narrowed", "u2", 3),
        (3, "company_admin_sees_all", "u3", 1),
        (4, "company_grant_ignored", "u4", 2),
    ]


def test_permissions_include_inactive_users_and_orphaned_scopes(report):
    columns = (
        "access_id",
        "is_active",
        "company_id",
        "company_name",
        "region_id",
        "region_name",
    )
    rows = report("user_permissions_view", ACCESS_DATA, *columns)
    assert [row[0] for row in rows] == [1, 2, 3, 4, 5, 6, 7, 9, 10]
    assert rows[5:8] == [
        (6, True, 1, "acme", 9, None),
        (7, False, 9, None, None, None),
        (9, True, None, None, 1, "Twin"),
    ]


def test_access_summary(report):
    columns = (
        "user_id",
        "total_grants",
        "assigned_roles",
        "accessible_companies",
        "accessible_regions",
    )
    assert report("user_access_summary_view", ACCESS_DATA, *columns) == [
        (1, 0, None, None, None),
        (2, 3, "Admin, general", "", "Twin"),
        (3, 1, "admin", "acme", None),
        (4, 2, "admin, company", "Zed, Inc., acme", None),
        (5, 1, "admin", None, None),
        (6, 2, "company, general", None, "Twin"),
    ]


def test_capabilities(report):
    assert report("user_capabilities", ACCESS_DATA) == [
        (1, [], [], False, False),
        (2, ["Admin", "general"], [], False, False),
        (3, ["admin"], ["acme"], True, True),
        (4, ["admin", "company"], ["Zed, Inc.", "acme"], True, True),
        (6, ["company", "general"], [], False, True),
    ]


def test_region_menu(report):
    all_options = [("Eire", 2, [4]), ("Global", 1, [1, 2, 3, 4]), ("Twin", 3, [1, 2])]
    assert report("user_region_menu", ACCESS_DATA) == [
        *[(1, *option) for option in all_options],
        *[(2, "Global", 1, [1, 2]), (2, "Twin", 2, [1, 2])],
        *[(3, *option) for option in all_options],
        *[(6, "Global", 1, [1]), (6, "Twin", 2, [1])],
    ]


def test_dashboard_totals(report):
    included = [
        ("2015-03-15", 1, 0.5),
        *[("2016-01-01", 1)] * 19,
        ("2022-09-20", 2, -1.0),
    ]
    excluded = [
        ("2015-03-14", 1, 1.0),
        ("2022-09-21", 1, 1.0),
        ("2020-01-01", 9),
        ("2020-01-01",),
    ]
    assert report(
        "user_dashboard_totals", ACCESS_DATA | {NEWS: articles(*included, *excluded)}
    ) == [
        (1, 4, 21, 2, -0.25, day("2022-09-20")),
        (2, 2, 21, 2, -0.25, day("2022-09-20")),
        (3, 4, 21, 2, -0.25, day("2022-09-20")),
        (4, 0, 0, 1, None, None),
        (6, 1, 20, 1, 0.5, day("2016-01-01")),
    ]


def test_first_feed_page(report):
    news = articles(
        *[("2020-01-01", 1)] * 21,
        ("2024-07-01", 2),
        ("2024-07-02", 1),
        ("2021-01-01", 9),
    )
    rows = report(
        "user_first_feed_page",
        ACCESS_DATA | {NEWS: news},
        "user_id",
        "position",
        "article_id",
    )
    multi_region_page = [22, *range(1, 20)]
    single_region_page = range(1, 21)
    pages = {
        1: multi_region_page,
        2: multi_region_page,
        3: multi_region_page,
        6: single_region_page,
    }
    assert rows == [
        (user, *entry) for user, page in pages.items() for entry in enumerate(page, 1)
    ]


def test_latest_indicators(report):
    macro = observations(
        (0, 1, JOBLESS, 5.0),
        (54, 1, PRICES, 7.0),
        (54, 2, PRICES, 8.0),
        (55, 1, PRICES, 9.0),
    )
    tables = ACCESS_DATA | {MACRO: macro, NEWS: articles(("2024-07-31", 1, 0.5))}
    latest = (1, day("2024-07-01"), 0.5, 8.0, None, None, None)
    assert report("user_latest_indicators", tables) == [
        (user, *latest) for user in (1, 2, 3, 6)
    ]


def test_macro_coverage(report):
    macro = observations((3, 1, PRICES, None), (1, 1, 9, 1.0), (0, 9, PRICES, 1.0))
    assert report("macro_coverage", {MACRO: macro}) == [("b", 2, month(1), month(3))]


def test_news_coverage(report):
    groups = [(None, None), (None, None), ("", 9), ("Wire", 9), ("wire", 9)]
    news = [(n, month(n), None, *group) for n, group in enumerate(groups)]
    assert report("news_coverage", {NEWS: news}) == [
        (None, None, 2, month(0), month(1)),
        *[(*groups[n], 1, month(n), month(n)) for n in (2, 3, 4)],
    ]


FETCHED_READINGS = [
    ("x", "y", day(obs_date), value, fetched_at)
    for obs_date, value, fetched_at in [
        ("2006-12-31", 1.0, EARLY),
        ("2007-01-01", None, EARLY),
        *[("2010-01-01", 5.0, EARLY), ("2010-01-01", 2.0, LATE)],
        *[("2011-01-01", 1.0, EARLY), ("2011-01-01", 2.0, LATE)],
        *[("2023-12-31", 4.0, EARLY), ("2023-12-31", float("nan"), LATE)],
        ("2024-01-01", 1.0, EARLY),
    ]
]


def test_fetched_series_coverage(report):
    expected = ("x", "y", 7, 4, 2, day("2007-01-01"), day("2023-12-31"))
    assert report("fetched_series_coverage", {READINGS: FETCHED_READINGS}) == [expected]


def test_revision_history(report):
    assert report("revision_history", {READINGS: FETCHED_READINGS}) == [
        ("x", "y", 3, 2, -1.0, 3.0)
    ]


def test_first_rows_check(report):
    macro = observations(
        (0, 9, PRICES), (2, 1, PRICES), (1, 1, JOBLESS), (1, 2, PRICES), (1, 1, PRICES)
    )
    news = articles(*[(month(n),) for n in (9, 1, 1, 0, 5, 5)])
    listings = {
        "macro_by_date": [4, 5, 3, 2],
        "macro_by_id": [2, 3, 4],
        "news_by_date": [4, 2, 3, 5, 6],
        "news_by_id": [1, 2, 3],
    }
    rows = report(
        "first_rows_check", {MACRO: macro, NEWS: news}, "listing", "position", "row_id"
    )
    assert rows == [
        (name, *entry) for name, ids in listings.items() for entry in enumerate(ids, 1)
    ]


def test_series_gap_report(report):
    macro = observations(
        (10, 9, 9, 1.0), (11, 9, 9, 2.0), (13, 9, 9, 6.0), (16, 9, 9), (20, 9, 8, 1.0)
    )
    assert report("series_gap_report", {MACRO: macro}) == [
        (9, 9, month(11), month(13), 1, 4.0),
        (9, 9, month(13), month(16), 2, None),
    ]


def test_lake_pointer_audit(report):
    expected = [
        (None, None, "missing", 2),
        ("", None, "missing", 1),
        (" /lake/data/a", None, "not_absolute", 1),
        ("/../lake//data/./x/../a/", "/lake/data/a", "ok", 1),
        ("/lake/data", "/lake/data", "no_file", 1),
        ("/lake/data2/a", "/lake/data2/a", "outside_root", 1),
    ]
    pointers = [pointer for pointer, *_, count in expected for _ in range(count)]
    tables = {
        NEWS: articles(*[(month(0), 1, None, None, pointer) for pointer in pointers]),
        RAW_NEWS: [("/lake/data/a", 1), ("/lake/data2/a", 1)],
    }
    assert report("lake_pointer_audit", tables) == expected


def test_lake_reconciliation(report):
    raw_news = [
        ("a", 1, 7, " RATES  rise", None, "29/2/2020", "x"),
        ("a", 2, None, " ", None, "1/1/2020", "x"),
        ("a", 3, 8, "New", None, "1/1/2020", "x"),
        ("b", 1, 7, "Rates rise", None, "29/2/2021", "x"),
    ]
    news = [
        (1, month(0), "Rates rise"),
        (2, month(0), "rates rise"),
        (3, month(0), None),
    ]
    assert report(
        "lake_reconciliation", {RAW_NEWS: raw_news, SCORES: [(7,), (7,)], NEWS: news}
    ) == [
        ("a", 3, 3, 1, 2, 2),
        ("b", 1, 0, 0, 0, 0),
    ]


def test_tag_sentiment_monthly(report):
    tags = [(1, None), (1, " Jobs\t"), (1, "oil"), (2, "JOBS"), (3, " "), (3, "oil")]
    scores = [
        (1, month(1), -1.0),
        (1, month(0), 0.5),
        (1, month(0), 0.25),
        (2, month(0), 0.75),
    ]
    scores += [
        (3, month(0), 1.0),
        (4, month(0), 0.0),
        (5, month(0), None),
        (6, None, 1.0),
    ]
    tables = {
        RAW_NEWS: [
            ("a", n, article_id, None, tag) for n, (article_id, tag) in enumerate(tags)
        ],
        SCORES: [
            (article_id, news_date, None, score)
            for article_id, news_date, score in scores
        ],
    }
    expected = [(month(0), None, 2, 0.5), (month(0), "jobs", 2, 0.5)]
    assert report("tag_sentiment_monthly", tables) == expected


NEWS_DATA = {
    NEWS: [
        (1, month(0), "Café wrap"),
        (2, month(0), "café  WRAP"),
        (3, month(0), "Same day"),
    ],
    SCORES: [
        *[(1, month(n), "CAFÉ wrap ") for n in (0, 1, 1, 4)],
        *[(2, month(2), "Cafe wrap"), (3, month(0), "Same day"), (4, None, "Same day")],
    ],
}


def test_headline_skip_audit(report):
    assert report("headline_skip_audit", NEWS_DATA) == [
        ("café wrap", 2, 4, 3, month(1), month(4))
    ]


def test_load_dry_run_report(report):
    readings = [
        ("b", "UNRATE", obs_date, 1.0)
        for obs_date in (month(0), month(1), day("2020-02-29"))
    ]
    readings += [
        ("b", "UNRATE", month(2), float("nan")),
        ("b", "later", day("2024-01-01"), 1.0),
    ]
    readings += [("a", "UNRATE", month(0), 1.0), ("a", "unrate", month(0), None)]
    tables = NEWS_DATA | {
        READINGS: readings,
        MACRO: observations((0, 1, JOBLESS), (0, 9, 9)),
    }
    assert report("load_dry_run_report", tables) == [
        ("daily_news", 6, 5, 1, 4),
        ("monthly_macro_indicators", 2, 1, 1, 3),
    ]


def test_monthly_sentiment_volume(report):
    scores = [
        (month(0), 0.5),
        (month(0), 0.5),
        (day("2020-01-31"), -1.0),
        (month(1), -0.5),
    ]
    scores += [(month(2), None), (None, 1.0)]
    rows = [(1, news_date, None, score) for news_date, score in scores]
    assert report("monthly_sentiment_volume", {SCORES: rows}) == [
        (month(0), 0.0, 3, "non_negative"),
        (month(1), -0.5, 1, "negative"),
        (month(2), None, 0, None),
    ]


def test_sentiment_coverage(report):
    month_ranges = {"across": range(28, 44), "after": range(31, 44), "short": range(12)}
    readings = [
        (agency, code, month(n), 1.0)
        for agency in month_ranges
        for n in month_ranges[agency]
        for code in HEADLINE_CODES
    ]
    scores = [
        (1, month(41), None, None),
        (2, day("2023-07-31"), None, 0.0),
        (3, month(43), None, 1.0),
    ]
    assert report("sentiment_coverage", {READINGS: readings, SCORES: scores}) == [
        ("across", 4, 1, 2, day("2023-05-01"), day("2023-07-01")),
        ("after", 1, 0, 0, None, None),
    ]


def test_sentiment_label_rollup(report):
    news = articles(
        ("2020-12-31", None, -1.0, "positive"), ("2021-01-01", None, None, "Neutral")
    )
    assert report("sentiment_label_rollup", {NEWS: news}) == [
        *[(depth, None, None, None, 2, 1, 0, 0, -1.0) for depth in (0, 1)],
        (2, None, 2020, None, 1, 1, 0, 0, -1.0),
        (2, None, 2021, None, 1, 0, 0, 0, None),
        (3, None, 2020, None, 1, 1, 0, 0, -1.0),
        (3, None, 2021, None, 1, 0, 0, 0, None),
    ]


def test_company_asset_exposure(report):
    max_value = Decimal("9999999999999999.99")
    end_date = day("2023-12-31")
    holdings = [
        *[
            ("a", 1, None, "USD", end_date, LATE),
            ("a", 1, max_value, "USD", end_date, EARLY),
        ],
        *[
            ("b", 1, max_value, "USD", month(0), EARLY),
            ("b", 1, 0, "USD", day("2024-01-01"), EARLY),
        ],
        *[
            ("c", 1, 0, "usd", end_date, EARLY),
            ("c", 1, max_value, "USD", end_date, EARLY),
        ],
        *[
            ("d", 1, None, None, month(0), EARLY),
            ("e", 9, max_value, "USD", end_date, EARLY),
        ],
    ]
    assets = [
        (n, name, "Bonds", None, *rest, None, timestamp)
        for n, (name, *rest, timestamp) in enumerate(holdings)
    ]
    assert report("company_asset_exposure", {ASSETS: assets}) == [
        (1, "acme", "Bonds", None, 1, 1, None, month(0)),
        (1, "acme", "Bonds", "USD", 3, 1, 2 * max_value, end_date),
    ]


def test_asset_inflation_impact(report):
    prices = [
        (0, 1, 100.0),
        (12, 1, 110.0),
        (0, 2, 50.0),
        (12, 2, 70.0),
        (1, 3, 0.0),
        (13, 3, 9.0),
    ]
    macro = observations(*[(n, agency, PRICES, value) for n, agency, value in prices])
    valuations = [
        (1, day("2020-12-31")),
        (1, month(12)),
        (1, month(40)),
        (None, month(12)),
    ]
    assets = [
        (n, "a", "Bonds", region, 1, 250, None, valuation_date)
        for n, (region, valuation_date) in enumerate(valuations)
    ]
    columns = ("asset_id", "inflation_month", "inflation_yoy", "real_value")
    assert report(
        "asset_inflation_impact", {MACRO: macro, ASSETS: assets}, *columns
    ) == [
        (0, None, None, None),
        *[(n, month(12), approx(25), approx(200)) for n in (1, 2)],
        (3, None, None, None),
    ]


def test_rolling_sentiment(report):
    scored_rows = [
        ("2020-01-01", 9, 1.0),
        ("2020-01-01", 9, 1.0),
        ("2020-01-30", 9, -0.5),
    ]
    news = articles(
        *scored_rows,
        ("2020-01-31", 9, 0.0),
        ("2020-01-15", 9),
        ("2020-01-15", None, 1.0),
    )
    assert report("rolling_sentiment", {NEWS: news}) == [
        (9, day("2020-01-01"), 2, 1.0, 2, 1.0),
        (9, day("2020-01-30"), 1, -0.5, 3, 0.5),
        (9, day("2020-01-31"), 1, 0.0, 2, -0.25),
    ]


def test_rate_change_event_study(report):
    rates = [(0, 1.0), (7, 1.125), (8, 1.2), (9, None), (10, 3.0), (20, 2.0)]
    news = articles(
        ("2020-07-01", 1, 1.0),
        ("2020-07-02", 1, 0.5),
        ("2020-08-01", 1, -1.0),
        ("2020-08-30", 1, 0.0),
        ("2020-08-31", 1, 1.0),
    )
    tables = {
        MACRO: observations(*[(n, 1, RATE, value) for n, value in rates]),
        NEWS: news,
    }
    assert report("rate_change_event_study", tables) == [
        (1, month(7), 1, 0.125, "hike", 1, 0.5, 2, -0.5),
        (1, month(20), 1, -1.0, "cut", 0, None, 0, None),
    ]


def test_lead_lag_detects_two_month_sentiment_lead(report):
    sentiments = [(n * n % 7) / 8 for n in range(12)]
    lagged_rows = [(n + 1, 1, JOBLESS, sum(sentiments[:n], 0.0)) for n in range(13)]
    macro = observations(*lagged_rows, *[(n + 1, 1, RATE, 2.0 * n) for n in range(13)])
    news = articles(
        *[(month(n), 1, sentiment) for n, sentiment in enumerate(sentiments)]
    )
    assert report("sentiment_indicator_lead_lag", {MACRO: macro, NEWS: news}) == [
        (1, JOBLESS, 2, 12, approx(1)),
        (1, RATE, 2, 12, None),
    ]


def test_regression_recovers_coefficients_and_requires_24_samples(report):
    sentiments = [(n * n % 7) / 8 for n in range(26)]
    inflation = 1.0
    prices = [100.0]
    for sentiment in sentiments[1:]:
        prices.append(prices[-1] * (1 + inflation / 100))
        inflation = 0.25 + 0.5 * inflation - 2 * sentiment
    price_rows = [
        (n, agency, PRICES, price)
        for agency in (1, 2)
        for n, price in enumerate(prices)
    ]
    news = articles(
        *[(month(n), 1, sentiment) for n, sentiment in enumerate(sentiments)]
    )
    rows = report(
        "inflation_sentiment_regression",
        {MACRO: observations(*price_rows[:-1]), NEWS: news},
    )
    assert rows == [approx((1, 24, 0.25, 0.5, -2, 1))]


def test_agency_disagreement(report):
    values = {0: (4.0, 4.0, 1.0, 9.0), 1: (2.0, 1.0, None), 2: (3.0, 3.0, None)}
    rows = [
        (n, agency, RATE, value)
        for n in values
        for agency, value in enumerate(values[n], 1)
    ]
    assert report("agency_disagreement", {MACRO: observations(*rows)}) == [
        (month(0), 1, "FEDFUNDS", 3, 1.0, 4.0, 4.0, "a"),
        (month(1), 1, "FEDFUNDS", 2, 1.0, 1.5, 2.0, "b"),
    ]


def test_data_dictionary_includes_empty_tables(report):
    news = [
        (1, month(0), "", None, None, float("nan")),
        (4, month(2), "é ", None, None, -0.5),
    ]
    rows = report(
        "data_dictionary_refresh", ACCESS_DATA | {NEWS: news, MACRO: [], ASSETS: []}
    )
    entries = {row[:2]: row[2:] for row in rows}
    assert entries["daily_news", "title"] == (
        "string",
        False,
        None,
        2,
        0,
        2,
        2,
        *[None] * 4,
    )
    assert entries["daily_news", "sentiment_score"][3:] == (
        2,
        1,
        1,
        None,
        -0.5,
        -0.5,
        None,
        None,
    )
    assert entries["daily_news", "news_date"][-2:] == (month(0), month(2))
    assert entries["assets", "asset_id"] == ("bigint", True, None, 0, 0, 0, *[None] * 5)
    assert entries["user_access", "role_name"][2] == "roles"
