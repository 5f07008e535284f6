"""Test that estimates stay within their error bounds on groups large enough to be approximated."""

import random
from collections import Counter, defaultdict
from datetime import UTC, date, datetime

import numpy as np
import pytest

from econpulse.plans import profiles
from econpulse.schemas import NEWS, READINGS
from tests.comparison import collect_sorted_rows
from tests.odd_tables import write_table

N_ARTICLES = 60_000


@pytest.fixture(scope="module")
def articles() -> list[tuple]:
    rng = random.Random(0)
    recurring_titles = {"Morning  Ledger": 20_000, "morning ledger": 50}
    recurring_titles |= {"Just in": 125, "Too rare": 55, " ": 99}
    titles = [
        title for title, count in recurring_titles.items() for _ in range(count)
    ] + [None]
    titles += [f"Story {n}" for n in range(N_ARTICLES - len(titles))]
    rng.shuffle(titles)
    return [
        (
            n,
            date(rng.choice([2019, 2020]), 1, rng.randint(1, 31)),
            title,
            rng.choice([None, "Wire", "Wire"]),
            rng.choice([None, 1, 1, 2]) if n else 3,
            rng.choice([None, rng.random() ** 3]) if n else 0.5,
        )
        for n, title in enumerate(titles)
    ]


@pytest.fixture(scope="module")
def large_folder(tmp_path_factory, articles) -> str:
    folder = tmp_path_factory.mktemp("large")
    timestamp = datetime(2024, 1, 1, tzinfo=UTC)
    readings = [
        ("A", str(region), day, float("nan") if score is None else score, timestamp)
        for _, day, _, _, region, score in articles
    ]
    for part in range(4):
        write_table(folder, NEWS, articles[part::4], str(part))
        write_table(folder, READINGS, readings[part::4], str(part))
    return str(folder)


def to_keyed_headlines(articles) -> list[tuple]:
    keyed_rows = [
        (" ".join((row[2] or "").lower().split()), row[3], row[1].year)
        for row in articles
    ]
    return [row for row in keyed_rows if row[0]]


def assert_within_rank_error(
    values: list[float], estimates: dict[float, float]
) -> None:
    values, size = np.array(values), len(values)
    for p, estimate in estimates.items():
        assert (values < estimate).sum() <= (p + 0.01) * size + 1
        assert (values <= estimate).sum() >= (p - 0.01) * size - 1


def test_indicator_quartiles(spark, large_folder, articles):
    result = collect_sorted_rows(
        profiles.approx_indicator_quartiles(spark, large_folder)
    )
    assert [row[0] for row in result] == ["1", "2", "3", "None"]
    for code, size, min_value, q1, q2, q3, max_value in result:
        values = [
            row[5] for row in articles if str(row[4]) == code and row[5] is not None
        ]
        assert (size, min_value, max_value) == (len(values), min(values), max(values))
        assert_within_rank_error(values, {0.25: q1, 0.5: q2, 0.75: q3})


def test_sentiment_bands(spark, large_folder, articles):
    groups = defaultdict(list)
    for _, day, _, _, region, score in articles:
        if region is not None and score is not None:
            groups[day.replace(day=1), region].append(score)
    result = collect_sorted_rows(profiles.approx_sentiment_bands(spark, large_folder))
    assert [row[:2] for row in result] == sorted(groups)
    for month, region, size, mean, p10, p50, p90 in result:
        values = groups[month, region]
        assert (size, mean) == (len(values), pytest.approx(np.mean(values)))
        assert_within_rank_error(values, {0.1: p10, 0.5: p50, 0.9: p90})


def test_distinct_headlines(spark, large_folder, articles):
    groups = defaultdict(list)
    for key, source, year in to_keyed_headlines(articles):
        for group in [(0, None, None), (1, source, None), (2, source, year)]:
            groups[group].append(key)
    result = collect_sorted_rows(
        profiles.approx_distinct_headlines(spark, large_folder)
    )
    assert len(result) == len(groups)
    for *group, size, estimate in result:
        keys = groups[tuple(group)]
        assert (size, estimate) == (len(keys), pytest.approx(len(set(keys)), rel=0.05))


def test_recurring_headlines(spark, large_folder, articles, monkeypatch):
    monkeypatch.setattr(profiles, "SKETCHES_PER_MERGE", 2)
    frequency = Counter(key for key, _, _ in to_keyed_headlines(articles))
    total = frequency.total()
    assert collect_sorted_rows(
        profiles.approx_recurring_headlines(spark, large_folder)
    ) == [
        (key, pytest.approx(frequency[key], abs=0.001 * total), total)
        for key in ("just in", "morning ledger")
    ]


def test_blank_headlines_return_no_rows(spark, tmp_path):
    write_table(tmp_path, NEWS, [(1, date(2020, 1, 1), " ")])
    assert profiles.approx_recurring_headlines(spark, str(tmp_path)).collect() == []
    assert profiles.approx_distinct_headlines(spark, str(tmp_path)).collect() == []
