"""Tests for matching warehouse articles to their rows in the raw data lake files."""

from datetime import date

import pytest

from econpulse.plans.lake import attach_article_content, prepared_articles
from econpulse.schemas import NEWS, RAW_NEWS
from tests.comparison import collect_sorted_rows

OWN = "/lake/own.csv"
DEFAULT = "/lake/main.csv"
OUTSIDE = "/private/own.csv"


def test_content_lookup_precedence(frame):
    raw_rows = [
        (OWN, 5, "Both", "1/1/2019"),
        (OWN, 4, " Both\t", "no date"),
        (DEFAULT, 1, "Both", "1/1/2019"),
        (DEFAULT, 3, "Both", "2/1/2020"),
        (DEFAULT, 2, "Both", "2020-01-02 9:30"),
        (DEFAULT, 6, None, "2/1/2020"),
        (OUTSIDE, 1, "Both", "2/1/2020"),
    ]
    cases = [
        ("Both", "/lake/x/../own.csv", (OWN, 4)),
        ("Both", "/lake/../private/own.csv", (DEFAULT, 2)),
        ("Both", None, (DEFAULT, 2)),
        (" ", OWN, (DEFAULT, 6)),
        (None, OWN, (None, None)),
        ("both", OWN, (None, None)),
    ]
    news_rows = [
        (n, date(2020, 1, 2), title, None, None, None, None, pointer)
        for n, (title, pointer, _) in enumerate(cases)
    ]
    raw_df = frame(
        RAW_NEWS,
        [(path, n, None, title, None, time) for path, n, title, time in raw_rows],
    )
    result_df = attach_article_content(frame(NEWS, news_rows), raw_df, "/lake", DEFAULT)
    expected = [(n, *row) for n, (_, _, row) in enumerate(cases)]
    assert (
        collect_sorted_rows(result_df, "article_id", "file_path", "row_no") == expected
    )


def test_prepared_articles_fails_on_invalid_date_in_strict_mode(spark, odd_folder):
    with pytest.raises(Exception, match="not a valid day-first date"):
        prepared_articles(spark, odd_folder, strict=True).collect()
