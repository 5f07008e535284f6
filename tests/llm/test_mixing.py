from collections import Counter

import pytest

from econpulse.llm.mixing import MixtureConfig, allocate_documents, mix_sources
from econpulse.llm.reports import MIXTURE, source_mix
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.made_up import DOCS_SCHEMA, EDGE_CASE_DOCS, prose

RATED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, source string, rating double"


def assert_meets_targets(allocation_df) -> None:
    rows = allocation_df.select(
        "source", "size", "source_size", "target", "taken", "copies"
    ).collect()
    source_sizes = {}
    for row in sorted(rows, key=lambda row: (row.source is None, row.source)):
        source_sizes[row.source] = source_sizes.get(row.source, 0) + row.size
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(source_sizes)}
    for source, target in brute_force.compute_mixing_targets(
        source_sizes, weights, 1.5, 2
    ).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(target))
            for row in source_rows
        )
        abs_error = abs(sum(row.taken for row in source_rows) - target)
        assert abs_error <= max(row.size for row in source_rows) / 2 + 1e-6
        assert max(row.copies for row in source_rows) <= min(
            2, min(row.copies for row in source_rows) + 1
        )


def test_targets_are_capped_and_redistributed_for_edge_case_sources(frame):
    doc_counts = {
        "Z": 3,
        "a": 300,
        "é": 150,
        "～": 40,
        "\U0001f600": 90,
        None: 60,
        "": 200,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, prose(5 + doc_id % 40, doc_id), source)
        for doc_id, source in enumerate(sources)
    ]
    assert_meets_targets(
        allocate_documents(
            frame(RATED_DOCS_SCHEMA, [*rows, (-1, None, "silent")]), MIXTURE
        )
    )


def test_report_meets_source_targets(spark, sample_folder):
    assert_meets_targets(source_mix(spark, sample_folder))


def test_mix_replicates_edge_case_rows_as_allocated_regardless_of_partitioning(frame):
    docs_df = frame(
        RATED_DOCS_SCHEMA,
        [(*row, "ab"[i % 2]) for i, row in enumerate(EDGE_CASE_DOCS * 2)],
    )
    allocations = collect_sorted_rows(
        allocate_documents(docs_df, MIXTURE),
        "doc_id",
        "text",
        "source",
        "size",
        "copies",
    )
    assert [row[3] for row in allocations] == [
        len(brute_force.words(row[1])) for row in allocations
    ]
    mixed_rows = collect_sorted_rows(
        mix_sources(docs_df.repartition(7), MIXTURE), "doc_id", "text", "source"
    )
    assert mixed_rows == [row[:3] for row in allocations for _ in range(row[4])]


def test_samples_documents_in_proportion_to_quality(frame):
    ratings = [4.0, 1.0, None, float("nan"), -1.0]
    rows = [
        (doc_id, "same size", "web", ratings[doc_id % 5]) for doc_id in range(20_000)
    ]
    config = MixtureConfig({"web": 1}, budget=0.02, quality="rating")
    mixed_df = mix_sources(
        frame(RATED_DOCS_SCHEMA, [*rows, (-1, "not asked for", "other", 9.0)]), config
    )
    rating_counts = Counter(rating for (rating,) in mixed_df.select("rating").collect())
    assert rating_counts.keys() == {4.0, 1.0} and rating_counts.total() == 400
    assert rating_counts[4.0] == pytest.approx(320, abs=30)


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig((1, -1))
