"""Tests for the monthly views and dashboard, using a small dataset with hand-computed results."""

from datetime import date

import pytest

from econpulse import schemas
from econpulse.plans import dashboard, views
from econpulse.settings import Period
from econpulse.sources.tables import Tables
from tests.comparison import collect_sorted_rows, collect_sorted_values
from tests.odd_tables import write_table

JAN, FEB, MAR, APR, MAY = (date(2020, month, 1) for month in range(1, 6))
FROM_MID_JANUARY = Period(date(2020, 1, 15), date(2020, 12, 31))


@pytest.fixture(scope="module")
def case(tmp_path_factory) -> str:
    observations = [
        (JAN, 1, 1, 100.0),
        (FEB, 1, 1, 102.0),
        (APR, 1, 1, 105.0),
        (JAN, 1, 2, 4.0),
        (FEB, 1, 2, None),
        (MAR, 1, 2, 5.0),
        (JAN, 2, 1, 90.0),
        (FEB, 2, 1, 99.0),
    ]
    articles = [
        (date(2020, 1, 5), 1, 0.5),
        (date(2020, 1, 20), 1, -0.25),
        (date(2020, 1, 21), 1, None),
        (date(2020, 4, 2), 1, None),
        (MAY, 1, 1.0),
        (date(2020, 2, 10), None, 1.0),
    ]
    tables = {
        schemas.REGIONS: [(1, "US", "United States", "country")],
        schemas.AGENCIES: [(1, "A", "First", 1), (2, "B", "Second", 1)],
        schemas.INDICATORS: [(1, "CPIAUCSL", "Prices"), (2, "UNRATE", "Unemployment")],
        schemas.MACRO: [(n, *row) for n, row in enumerate(observations, 1)],
        schemas.NEWS: [
            (n, day, "Title", "Wire", *rest)
            for n, (day, *rest) in enumerate(articles, 1)
        ],
    }
    data_dir = tmp_path_factory.mktemp("case")
    for spec, rows in tables.items():
        write_table(data_dir, spec, rows)
    return str(data_dir)


def test_wide_view(spark, case):
    wide_df = views.monthly_region_wide_view(spark, case)
    columns = ("avg_monthly_sentiment", "cpi_value", "cpi_mom", "unemployment_rate_mom")
    assert collect_sorted_rows(wide_df, "month_date", *columns) == [
        (JAN, 0.125, 100.0, None, None),
        (FEB, None, 102.0, 9.0, None),
        (MAR, None, None, None, None),
        (APR, None, 105.0, 3.0, None),
    ]


def test_wide_view_with_custom_indicator_columns(spark, case):
    inputs = views.get_view_inputs(Tables(spark, case))
    wide_df = views.build_monthly_wide(
        *inputs, columns={"UNRATE": ("jobless", "jobless_change")}
    )
    assert wide_df.columns[-3:] == [
        "avg_monthly_sentiment",
        "jobless",
        "jobless_change",
    ]
    assert collect_sorted_values(wide_df, "jobless") == [None, None, 4.0, 5.0]


def test_long_view_requires_news_allows_null_scores_and_supports_sql(spark, case):
    assert collect_sorted_values(
        views.monthly_long_view(spark, case), "month_date"
    ) == [JAN, JAN, JAN, APR]
    query = """
        SELECT indicator_mom, avg_monthly_sentiment FROM monthly_long_view WHERE month_date = :m
    """
    assert collect_sorted_rows(spark.sql(query, {"m": APR})) == [(3.0, None)]


def test_first_month_in_period_retains_mom_change(spark, case):
    dashboard_df = dashboard.dashboard_monthly(spark, case, FROM_MID_JANUARY, [1])
    assert collect_sorted_rows(dashboard_df, "position", "month_date", "cpi_mom")[
        0
    ] == (1, FEB, 9.0)


def test_last_month_in_period_uses_full_month_sentiment(spark, case):
    dashboard_df = dashboard.dashboard_monthly(
        spark, case, Period(JAN, date(2020, 1, 10))
    )
    assert collect_sorted_values(dashboard_df, "avg_monthly_sentiment") == [0.125]


def test_sentiment_trend_averages_only_days_in_period(spark, case):
    trend_df = dashboard.dashboard_sentiment_trend(spark, case, FROM_MID_JANUARY)
    expected = [(JAN, -0.25), (APR, None), (MAY, 1.0)]
    assert collect_sorted_rows(trend_df, "month_date", "sentiment_score") == expected


@pytest.mark.parametrize("report", [dashboard.dashboard_monthly, dashboard.news_feed])
def test_empty_region_filter_returns_no_rows(spark, case, report):
    assert report(spark, case, FROM_MID_JANUARY, []).count() == 0


def test_news_feed_pagination(spark, case):
    page_df = dashboard.news_feed_page(
        spark, case, FROM_MID_JANUARY, page=2, page_size=3
    )
    assert collect_sorted_rows(
        page_df, "position", "article_id", "total_rows", "total_pages"
    ) == [(4, 2, 4, 2)]


def test_article_requests_match_only_articles_in_feed(spark, frame, case):
    feed_df = dashboard.get_news_feed(Tables(spark, case), FROM_MID_JANUARY)
    request_texts = ("1", "2", "2", "003", "+4", "6", None)
    requests_df = frame("request_text string", [(text,) for text in request_texts])
    matched_df = dashboard.select_articles(feed_df, requests_df)
    assert collect_sorted_rows(matched_df, "request_text", "article_id") == [
        ("003", 3),
        ("2", 2),
    ]
