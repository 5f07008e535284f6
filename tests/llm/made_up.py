"""Synthetic texts and rows for the tests."""

import random

import pyarrow.parquet as pq

DOCS_SCHEMA = "doc_id long, text string"


def prose(n_words: int, seed: int) -> str:
    """Generate lines of random words in which no phrase is likely to repeat."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeiolnrstéñ", k=rng.randint(2, 8))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) + "." for start in range(0, n_words, 12)
    )


def mutate_words(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


# Covers nulls, blank and very long texts, unusual whitespace, duplicate ids and duplicate rows.
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r "),
    (4, "one"),
    (5, "Two  WORDS\n"),
    (6, "É é İ ß \U0001f600 no break wide \x00 nul\x1c"),
    (7, "a a a a a a\r\n\r\na a a a a a\r\n<b>#1 & 100%|$*"),
    (None, prose(60, 1)),
    (None, None),
    (8, prose(70, 2)),
    (8, prose(70, 2)),
    (9, prose(80, 3)),
    (9, prose(80, 4)),
    (-5, prose(220_000, 5)),
    (10, "x" * 70_000),
]


def stored_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def sort_rows(rows) -> list[tuple]:
    """Sort rows in the same order as `collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
