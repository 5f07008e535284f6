import pytest
from hypothesis import given
from hypothesis import strategies as st

from econpulse.llm.arrays import Texts
from econpulse.llm.repetition import (
    RepetitionRules,
    apply_quality_rules,
    drop_low_quality,
    repetition_measures,
)
from econpulse.llm.reports import repetition_report
from tests.comparison import collect_sorted_rows, collect_sorted_values
from tests.llm import brute_force
from tests.llm.made_up import DOCS_SCHEMA, EDGE_CASE_DOCS, sort_rows, prose, stored_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@given(st.lists(st.text("ab é#\n\t", max_size=80), min_size=1, max_size=6))
def test_metrics_match_brute_force(texts):
    metrics = repetition_measures(Texts([text.encode() for text in texts]), (2, 5))
    for i, text in enumerate(texts):
        assert [metrics[name][i] for name in COUNT_COLUMNS] == [
            *brute_force.compute_repetition_counts(text)[:5]
        ]
        for ngram_size in (2, 5):
            expected = brute_force.compute_ngram_fraction(text, ngram_size)
            assert metrics[f"dup_{ngram_size}gram_share"][i] == pytest.approx(expected)


def test_edge_case_metrics_match_brute_force_per_row(frame):
    result_df = apply_quality_rules(frame(DOCS_SCHEMA, EDGE_CASE_DOCS))
    expected = [
        (doc_id, *brute_force.compute_repetition_counts(text))
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert collect_sorted_rows(
        result_df, "doc_id", *COUNT_COLUMNS, "base_failed"
    ) == sort_rows(expected)


def test_quality_rules_list_exceeded_thresholds(frame):
    menu_text = "\n".join(f"entry{i}\nreadmoreaboutthisentry" for i in range(40))
    rows = [
        (1, prose(49, 1)),
        (2, prose(50, 1)),
        (3, menu_text),
        (4, "\n".join([prose(40, 2)] * 2)),
    ]
    result_df = apply_quality_rules(
        frame(DOCS_SCHEMA, rows), RepetitionRules(max_ngram_shares={5: 0.3})
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "base_failed", "exceeded", "kept"
    ) == [
        (1, True, [], False),
        (2, False, [], True),
        (3, False, ["dup_line_share"], False),
        (4, True, ["dup_line_share", "dup_5gram_share"], False),
    ]
    assert collect_sorted_values(
        drop_low_quality(frame(DOCS_SCHEMA, rows)), "doc_id"
    ) == [2]


def test_report_matches_brute_force_and_keeps_clean_documents(spark, sample_folder):
    report_pdf = repetition_report(spark, sample_folder).toPandas().set_index("doc_id")
    for doc_id, text in stored_rows(sample_folder, "documents", "doc_id", "text"):
        actual = report_pdf.loc[doc_id, [*COUNT_COLUMNS, "base_failed"]]
        assert tuple(actual) == brute_force.compute_repetition_counts(text)
    labels = stored_rows(sample_folder, "labels", "doc_id", "quality")
    high_quality_pdf = report_pdf.loc[[doc_id for doc_id, quality in labels if quality]]
    assert high_quality_pdf[~high_quality_pdf.base_failed].kept.mean() > 0.99
