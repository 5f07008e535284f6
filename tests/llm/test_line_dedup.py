import pyarrow.parquet as pq
import pytest

from econpulse.llm.line_dedup import (
    LineIndex,
    hash_lines,
    remove_common_lines,
    strip_lines,
)
from econpulse.llm.reports import common_line_report
from tests.comparison import collect_sorted_rows, collect_sorted_values
from tests.llm import brute_force
from tests.llm.made_up import DOCS_SCHEMA, EDGE_CASE_DOCS, sort_rows, stored_rows


@pytest.mark.parametrize("batches", [1, 4])
def test_edge_cases_match_brute_force_across_batch_counts(frame, batches):
    rows = EDGE_CASE_DOCS + [
        (20, "Menu\nÉté\n\nown\n\tMENU\r\nTwice"),
        (21, " menu\v\nété\n\ntwice\ntwice\n menu"),
        (None, "menu"),
        (22, "ÉTÉ\n\nthrice"),
        (22, "ÉTÉ\n\nthrice"),
        (22, "ÉTÉ\n\nthrice"),
        (23, "\n".join(["menu", "mine"] * 30_000)),
    ]
    result_df = remove_common_lines(
        frame(DOCS_SCHEMA, rows), min_docs=3, batches=batches
    )
    expected = sort_rows(brute_force.without_common_lines(rows, 3))
    assert (20, 6, 2, "Été\n\nown\nTwice") in expected
    assert (
        collect_sorted_rows(result_df, "doc_id", "n_lines", "n_dropped", "text")
        == expected
    )


def test_index_runs_are_sorted_compacted_and_skip_known_common_lines(
    spark, frame, tmp_path
):
    def make_batch(doc_id: int, text: str):
        return hash_lines(frame(DOCS_SCHEMA, [(doc_id, text)]))

    index = LineIndex(spark, str(tmp_path), min_docs=2, fanout=2)
    probe_df = frame(DOCS_SCHEMA, [(9, "early\nlate\nonce\nreplayed")])
    assert collect_sorted_values(
        strip_lines(probe_df, hash_lines(probe_df), index), "n_dropped"
    ) == [0]

    index.add(make_batch(0, "early\nlate\n" + "\n".join(map(str, range(100)))), 0)
    index.add(make_batch(1, "early\nreplayed"), 1)
    reopened_index = LineIndex(spark, str(tmp_path), min_docs=2, fanout=2)
    reopened_index.add(make_batch(1, "early\nreplayed"), 1)
    reopened_index.add(make_batch(2, "early\nlate\nonce"), 2)

    compacted_run, latest_run = reopened_index.runs()
    assert (
        compacted_run.level,
        compacted_run.first,
        compacted_run.last,
        latest_run.level,
    ) == (1, 0, 1, 0)
    assert pq.read_table(tmp_path / latest_run.name).num_rows == 2
    for part_file in (tmp_path / compacted_run.name).glob("part-*"):
        hashes = pq.read_table(part_file)["hash"].to_pylist()
        assert hashes == sorted(hashes)
    assert collect_sorted_values(
        strip_lines(probe_df, hash_lines(probe_df), reopened_index), "text"
    ) == ["once\nreplayed"]
    assert not spark.catalog.listTables(pattern="line_run_*")


def test_report_matches_brute_force(spark, sample_folder):
    rows = stored_rows(sample_folder, "documents", "doc_id", "text")
    expected = [
        (*row[:3], brute_force.sha256(row[3]))
        for row in brute_force.without_common_lines(rows, 10)
    ]
    assert any(row[2] for row in expected)
    assert collect_sorted_rows(common_line_report(spark, sample_folder)) == sort_rows(
        expected
    )
