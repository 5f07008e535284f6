import random
from dataclasses import replace

import numpy as np
import pytest

from econpulse.llm import crowded_stars, minhash
from econpulse.llm.minhash import Sets
from econpulse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from econpulse.llm.reports import SIMILARITY, near_duplicate_groups
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.made_up import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    mutate_words,
    sort_rows,
    prose,
    stored_rows,
)


def signature_without_early_stop(elements: np.ndarray, width: int) -> list[int]:
    signature = [2**64 - 1] * width
    draws = [minhash.generate_draws(elements, rank, width) for rank in range(width)]
    for element_idx in range(len(elements)):
        permutation = list(range(width))
        for rank, (swap_indices, fractions) in enumerate(draws):
            swap_idx = swap_indices[element_idx]
            permutation[rank], permutation[swap_idx] = (
                permutation[swap_idx],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 32 | int(fractions[element_idx])
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    sizes = np.array([1, 0, 2, 7, 40, 900, 3])
    sets = Sets(
        np.random.default_rng(0).integers(2**64, size=sizes.sum(), dtype=np.uint64),
        sizes,
    )
    expected = [signature_without_early_stop(elements, 32) for elements in sets.each()]
    assert minhash.compute_signatures(sets, 32).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_independent_hashes():
    values = np.random.default_rng(1).integers(2**64, size=(2000, 40), dtype=np.uint64)
    left_signatures, right_signatures = (
        minhash.compute_signatures(Sets(elements.ravel(), np.full(2000, 30)), 64)
        for elements in (values[:, :30], values[:, 10:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 64


def test_union_find_merges_shuffled_chain_into_one_component():
    nodes = np.random.default_rng(2).permutation(500)
    assert minhash.union_find(502, nodes[:-1], nodes[1:]).tolist() == [0] * 500 + [
        500,
        501,
    ]


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(frame):
    words = [f"w{i}" for i in range(400)]
    chain = [(100 - step, " ".join(words[5 * step :][:100])) for step in range(30)]
    at_threshold = [
        (20, " ".join(words[300:322])),
        (21, " ".join(words[300:319]).upper()),
    ]
    below_threshold = [(22, " ".join(words[350:371])), (23, " ".join(words[350:368]))]
    rows = EDGE_CASE_DOCS + chain + at_threshold + below_threshold
    rows += [(30, "two words"), (31, ""), (32, prose(60, 1)), (33, "é"), (34, "É")]
    rows += [(35, mutate_words(prose(220_000, 5), 100, 1))]
    actual = collect_sorted_rows(
        find_near_duplicates(frame(DOCS_SCHEMA, rows), SIMILARITY)
    )
    assert actual == sort_rows(brute_force.near_duplicates(rows, 3, 85))
    assert {(21, 17, 20, False), (23, 16, 23, True), (100, 98, 71, False)} <= set(
        actual
    )


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the row count of each DataFrame returned by `crowded_stars.tiles`."""
    original_tiles = crowded_stars.tiles
    row_counts = []

    def tiles_spy(*args):
        tiles_df = original_tiles(*args)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(crowded_stars, "tiles", tiles_spy)
    return row_counts


def assert_matches_brute_force(
    frame, texts: list[str], config: SimilarityConfig = SIMILARITY
) -> None:
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    result_df = find_near_duplicates(frame(DOCS_SCHEMA, rows).repartition(5), config)
    assert collect_sorted_rows(result_df) == sort_rows(
        brute_force.near_duplicates(rows, 3, 85)
    )


@pytest.mark.parametrize("rows_per_band", [7, 1])
def test_splitting_large_cluster_into_blocks_preserves_matches(
    frame, tile_rows, like_large_tables, monkeypatch, rows_per_band
):
    monkeypatch.setattr(crowded_stars, "BLOCK_MEMBERS", (8, 8))
    rng, original = random.Random(3), prose(200, 1)
    distant_variants = [
        mutate_words(original, rng.randint(4, 9), seed) for seed in range(80)
    ]
    texts = (
        [original] * 50
        + distant_variants
        + [mutate_words(original, 1, seed) for seed in range(100, 160)]
    )
    texts += [
        mutate_words(text, 4, 200 + seed)
        for seed, text in enumerate(distant_variants[:40])
    ]
    texts += [f"{original} {prose(70, 300 + seed)}" for seed in range(60)]
    texts += [
        original[:-150],
        *[mutate_words(original[:-170], 4, 400 + seed) for seed in range(30)],
    ]
    assert_matches_brute_force(frame, texts, replace(SIMILARITY, rows=rows_per_band))
    assert sum(tile_rows) > 0


def test_large_cluster_of_copies_with_unique_edits_skips_tiling(frame, tile_rows):
    original = prose(200, 1).replace("\n", " ")
    assert_matches_brute_force(
        frame, [mutate_words(original, seed % 10, seed) for seed in range(400)]
    )
    assert tile_rows == [0]


def test_two_similar_clusters_avoid_all_pairs_comparison(frame, tile_rows):
    versions = [prose(200, 1), mutate_words(prose(200, 1), 8, 0)]
    near_duplicates = [
        mutate_words(versions[seed % 2], 1, seed) for seed in range(1, 400)
    ]
    assert_matches_brute_force(frame, versions + near_duplicates)
    assert sum(tile_rows) < 5 * len(near_duplicates)


def test_deduplication_keeps_one_row_per_group(frame):
    text = prose(300, 1)
    other_text = prose(300, 2)
    null_id_text = prose(300, 3)
    expected = [
        (1, mutate_words(text, 2, 1)),
        (5, other_text),
        (None, null_id_text),
        (7, ""),
        (8, ""),
        (9, None),
    ]
    rows = expected + [
        (2, text),
        (3, text),
        (None, text),
        (5, other_text),
        (None, null_id_text),
    ]
    assert collect_sorted_rows(
        drop_near_duplicates(frame(DOCS_SCHEMA, rows))
    ) == sort_rows(expected)


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=80)


def test_report_matches_brute_force(spark, sample_folder):
    rows = stored_rows(sample_folder, "documents", "doc_id", "text")
    expected = sort_rows(brute_force.near_duplicates(rows, 3, 85))
    assert collect_sorted_rows(near_duplicate_groups(spark, sample_folder)) == expected
