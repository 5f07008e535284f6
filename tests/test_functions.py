"""Tests comparing column expressions with plain Python. The corrupted text is synthetic."""

import posixpath
import random
import re
import sys
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from econpulse.functions import dates, numbers, paths, sentiment, text
from tests.odd_tables import EDGE_CASE_STRINGS

PREDICTIONS_TYPE = "array<struct<label: string, score: double>>"
CHARACTERS = text.WHITESPACE + "aZ.~\x00\x08\x1b\x7fÉİΣß\N{ZERO WIDTH SPACE}\N{ROCKET}"


@pytest.fixture(scope="module")
def apply(frame):
    def evaluate(function, values, data_type="string"):
        df = frame(f"value {data_type}", [(value,) for value in values])
        return [result for (result,) in df.select(function("value")).collect()]

    return evaluate


def test_whitespace_matches_python_isspace():
    assert set(text.WHITESPACE) == {
        chr(c) for c in range(sys.maxunicode) if chr(c).isspace()
    }


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(CHARACTERS, max_size=12), min_size=40, max_size=40))
def test_text_functions_match_python(apply, generated):
    texts = generated + EDGE_CASE_STRINGS[1:]
    ascii_only = [re.sub("[^\0-\x7f]", " ", value) for value in texts]
    assert apply(text.strip, texts) == [value.strip() for value in texts]
    assert apply(text.clean_text, texts) == [
        " ".join(value.split())[:512] for value in ascii_only
    ]
    expected_keys = [" ".join(value.split()).lower()[:500] for value in texts]
    assert apply(text.normalize_title, texts) == expected_keys


def test_null_and_blank_titles_normalize_to_empty_string(apply):
    assert apply(text.normalize_title, [None, " \t"]) == ["", ""]


def test_clean_text_handles_long_non_ascii_prefix(apply):
    assert apply(text.clean_text, ["é " * 30_000 + "found"]) == ["found"]


def test_model_input_is_truncated_after_concatenation(apply):
    def build_input(title):
        return text.build_model_input(title, text.cut(title, 2), max_chars=6)

    assert apply(build_input, ["Up.", "abcd"]) == ["Up.. U", "abcd. "]


def test_usernames_ignore_case_and_trailing_spaces_only(apply):
    assert apply(text.caseless_key, ["ÉMILE  ", " a\t"]) == ["émile", " a\t"]


def test_parses_day_first_dates(apply):
    valid = [
        "3/04/2020",
        "03-4-2020 7:05",
        "3.4.2020 23:59:59",
        "2020-04-03",
        "2020-04-03 00:00",
    ]
    invalid = [
        "31/02/2020",
        "29/2/2021",
        "3/4-2020",
        "3/4/20",
        "2020-4-03",
        "3/4/2020 24:00",
    ]
    invalid += [
        "3/4/2020 1:60",
        "3/4/2020 1:00:60",
        "3/4/2020\n",
        " 3/4/2020",
        "1/1/0000",
    ]
    invalid += ["", None]
    assert apply(dates.parse_day_first, valid) == [date(2020, 4, 3)] * len(valid)
    assert apply(dates.parse_day_first, invalid) == [None] * len(invalid)


def test_strict_parsing_fails_on_invalid_but_not_on_missing_dates(apply):
    def parse_strict(column):
        return dates.parse_day_first(column, strict=True)

    assert apply(parse_strict, [None, "", "1/2/2020"]) == [None, None, date(2020, 2, 1)]
    with pytest.raises(Exception, match="not a valid day-first date: 31/02/2020"):
        apply(parse_strict, ["31/02/2020"])


def test_three_decimals_rounds_exact_binary_value(apply):
    rng = random.Random(0)
    values = [n / 2000 for n in range(-2100, 2100)] + [
        rng.uniform(-2, 2) for _ in range(500)
    ]
    values += [-1e-9, -0.0, 5e-324, 12345.6785]
    assert apply(numbers.three_decimals, values, "double") == [
        f"{value:.3f}" for value in values
    ]
    assert apply(numbers.three_decimals, [None], "double") == [None]


def test_parse_id_accepts_only_ascii_digits(apply):
    arabic_one = "\N{ARABIC-INDIC DIGIT ONE}"
    texts = ["7", "0" * 40 + "7", "+7", " 7", "7\n", "7.0", "", "9" * 40, arabic_one]
    assert apply(numbers.parse_id, texts) == [7, 7] + [None] * 7


def test_normalize_path_matches_posixpath(apply):
    rng = random.Random(0)
    segments = ["", ".", "..", "...", ".a", "a", "b c", "\\"]
    file_paths = [
        "/" + "/".join(rng.choices(segments, k=rng.randrange(7))) for _ in range(500)
    ]
    expected = ["/" + posixpath.normpath(path).lstrip("/") for path in file_paths]
    assert apply(paths.normalize_path, file_paths) == expected
    assert apply(paths.normalize_path, ["a/b", "", None]) == [None] * 3


def test_pointer_in_root_rejects_paths_outside_root(apply):
    file_paths = [
        "/lake",
        "/lake/x/../a.csv",
        "/lake/../a.csv",
        "/lake2/a.csv",
        "lake/a.csv",
        None,
    ]
    in_root = apply(lambda column: paths.pointer_in_root(column, "/lake/"), file_paths)
    assert in_root == [True, True, False, False, False, False]


def test_score_and_label_are_independent(apply):
    predictions = [
        [("positive", 0.375), ("negative", 0.125), ("neutral", 0.5)],
        [("negative", 0.5), ("neutral", 0.5)],
        [],
    ]
    assert apply(sentiment.net_sentiment, predictions, PREDICTIONS_TYPE) == [
        0.25,
        -0.5,
        0.0,
    ]
    assert apply(sentiment.top_label, predictions, PREDICTIONS_TYPE) == [
        "neutral",
        "negative",
        None,
    ]


def test_feed_labels(frame):
    day, dash = date(2020, 1, 5), sentiment.EM_DASH
    rows = [
        (day, "Wire", "neutral", 0.1234),
        (day, "", None, -0.0001),
        (day, None, "positive"),
    ]
    feed_df = frame("day date, source string, label string, score double", rows)
    labels_df = feed_df.select(sentiment.feed_labels(*feed_df.columns))
    assert [tuple(labels) for (labels,) in labels_df.collect()] == [
        ("05 Jan 2020", "Wire", "neutral (0.123)"),
        ("05 Jan 2020", dash, f"{dash} (-0.000)"),
        ("05 Jan 2020", dash, "positive"),
    ]
