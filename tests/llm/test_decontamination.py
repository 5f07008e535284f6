import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from econpulse.llm.arrays import Texts
from econpulse.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from econpulse.llm.reports import contamination_report
from econpulse.llm.wu_manber import WORD_BYTES, WindowSearch
from tests.comparison import collect_sorted_rows, collect_sorted_values
from tests.llm import brute_force
from tests.llm.made_up import DOCS_SCHEMA, EDGE_CASE_DOCS, sort_rows, prose, stored_rows

ITEMS_SCHEMA = "item_id long, text string"
TEXT_LISTS_STRATEGY = st.lists(st.text("aAé .-", max_size=60), min_size=1, max_size=5)


def encode_texts(texts: list[str]) -> Texts:
    return Texts([text.encode() for text in texts])


@given(TEXT_LISTS_STRATEGY, TEXT_LISTS_STRATEGY, st.integers(1, 7))
def test_search_finds_all_occurrences(texts, items, window):
    matches = WindowSearch(encode_texts(items), window).search(encode_texts(texts))
    expected = brute_force.contamination(texts, list(enumerate(items)), window)
    for i, (n_words, hit_positions, item_ids) in enumerate(expected):
        hit_mask = matches.hit[matches.words.bounds[i] : matches.words.bounds[i + 1]]
        assert (len(hit_mask), np.flatnonzero(hit_mask).tolist()) == (
            n_words,
            hit_positions,
        )
        assert [
            str(item) for text_index, item in matches.pairs if text_index == i
        ] == item_ids


def test_shift_table_skips_most_positions_and_matches_at_any_offset():
    item = prose(13, 1)
    search = WindowSearch(encode_texts([item]), 13)
    texts = encode_texts(
        [f"{prose(300 + offset, offset + 2)} {item}" for offset in range(300)]
    )
    assert search.search(texts).hit.sum() == 300 * 13
    hashes = texts.hashes(texts.words(WORD_BYTES))
    assert len(search.tables[0].stops(hashes)) < len(hashes) / 50


@pytest.mark.parametrize("shard_bytes", [1 << 20, 200])
def test_edge_cases_match_brute_force_for_any_shard_size(frame, shard_bytes):
    items = [
        (10, prose(30, 2)),
        (10, prose(30, 2)),
        (9, prose(20, 2)),
        (2, "two, words!"),
        (3, None),
    ]
    items += [(4, " - "), (None, "ONE"), (5, prose(14, 5))]
    rule = ContaminationRule(shard_bytes=shard_bytes)
    actual = find_contamination(
        frame(DOCS_SCHEMA, EDGE_CASE_DOCS), frame(ITEMS_SCHEMA, items), rule
    )
    expected = brute_force.contamination([text for _, text in EDGE_CASE_DOCS], items)
    assert collect_sorted_rows(
        actual, "doc_id", "n_words", "hit_words", "item_ids"
    ) == sort_rows(
        (doc_id, *result) for (doc_id, _), result in zip(EDGE_CASE_DOCS, expected)
    )


def test_contamination_threshold_is_five_percent_of_words(frame):
    item = prose(13, 1)
    docs = frame(
        DOCS_SCHEMA,
        [(1, f"{item} {prose(247, 2)}"), (2, f"{item} {prose(248, 2)}"), (3, "")],
    )
    assert collect_sorted_values(
        drop_contaminated(docs, frame(ITEMS_SCHEMA, [(1, item)])), "doc_id"
    ) == [2, 3]
    assert drop_contaminated(docs, frame(ITEMS_SCHEMA)).count() == 3


def test_report_matches_brute_force(spark, sample_folder):
    doc_ids, texts = zip(*stored_rows(sample_folder, "documents", "doc_id", "text"))
    matches = brute_force.contamination(
        texts, stored_rows(sample_folder, "benchmark", "item_id", "text")
    )
    expected = [
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            brute_force.sha256(",".join(item_ids)),
            20 * len(hit_positions) >= n_words > 0,
        )
        for doc_id, (n_words, hit_positions, item_ids) in zip(doc_ids, matches)
    ]
    assert any(row[-1] for row in expected)
    assert collect_sorted_rows(contamination_report(spark, sample_folder)) == sort_rows(
        expected
    )
