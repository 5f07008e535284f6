"""Shingling, SuperMinHash signatures, and exact Jaccard comparison within a bounded block.

See Ertl, "SuperMinHash: A New Minwise Hashing Algorithm for Jaccard Similarity Estimation" (2017).
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from econpulse.llm import arrays
from econpulse.llm.arrays import Texts

_EMPTY_SLOT = np.iinfo(np.uint64).max

# Number of shingles per chunk when multiplying the set incidence matrix.
_MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class Sets:
    """Sets of 64-bit values, stored as one flat array plus the size of each set."""

    values: np.ndarray
    sizes: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def each(self) -> list[np.ndarray]:
        return np.split(self.values, np.cumsum(self.sizes)[:-1])


def build_shingle_sets(texts: Texts, shingle_size: int) -> Sets:
    """Return the sorted, distinct hashes of each text's word n-grams, ignoring ASCII case.

    A text with fewer than `shingle_size` words yields one shingle; a text with no words yields none.
    """
    texts = texts.lowered()
    words = texts.words()
    hashes = np.append(texts.hashes(words), np.zeros(shingle_size, np.uint64))
    counts = np.maximum(words.counts - shingle_size + 1, np.minimum(words.counts, 1))
    starts = arrays.concat_ranges(words.bounds[:-1], counts)
    n_words = np.repeat(words.counts, counts)
    rolling_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_size):
        rolling_hashes = rolling_hashes * arrays.GOLDEN_RATIO_64 + hashes[
            starts + offset
        ] * (offset < n_words)
    shingles = Sets(arrays.mix(rolling_hashes), counts)
    for values in shingles.each():
        values.sort()
    distinct_mask = arrays.run_start_mask(shingles.values) | arrays.run_start_mask(
        shingles.owners
    )
    return Sets(
        shingles.values[distinct_mask],
        arrays.segment_sums(distinct_mask, arrays.counts_to_offsets(counts)),
    )


def generate_draws(
    elements: np.ndarray, rank: int, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a pseudorandom swap index in [rank, n_slots) and a 32-bit fraction per element."""
    bits = arrays.mix(
        elements + np.uint64((rank + 1) * int(arrays.GOLDEN_RATIO_64) % 2**64)
    )
    return (
        rank + ((bits >> 32) * (n_slots - rank) >> 32).view(np.int64),
        bits & 0xFFFFFFFF,
    )


def compute_signatures(sets: Sets, n_slots: int) -> np.ndarray:
    """Return a signature per set. A slot's collision probability equals the Jaccard similarity.

    Each element permutes the slots with a Fisher-Yates shuffle and hashes to `rank + fraction` in
    the slot drawn at each rank; each slot keeps its minimum. An element has a low rank in only a few
    slots, which reduces the variance. All elements are processed one rank at a time, and a set stops
    early once all its slots are filled, since later ranks only produce larger values.
    """
    signatures = np.full((len(sets.sizes), n_slots), _EMPTY_SLOT)
    elements = sets.values
    sizes = sets.sizes
    active_sets = np.flatnonzero(sets.sizes)
    slot_offsets = sets.owners * n_slots
    perm_offsets = None
    permutations = None
    for rank in range(n_slots):
        swap_indices, fractions = generate_draws(elements, rank, n_slots)
        slot_indices = swap_indices
        if rank:
            slot_indices = permutations[perm_offsets + swap_indices]
            permutations[perm_offsets + swap_indices] = permutations[
                perm_offsets + rank
            ]
        np.minimum.at(
            signatures.ravel(), slot_offsets + slot_indices, fractions | rank << 32
        )
        has_empty_slots = (signatures[active_sets] == _EMPTY_SLOT).any(axis=1)
        if not has_empty_slots.any():
            break
        active_mask = np.repeat(has_empty_slots, sizes[active_sets])
        elements = elements[active_mask]
        slot_offsets = slot_offsets[active_mask]
        active_sets = active_sets[has_empty_slots]
        if rank:
            perm_offsets = perm_offsets[active_mask]
        else:
            # Large sets fill every slot at rank 0, so permutations are only allocated for small sets.
            permutations = np.tile(
                np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(elements)
            )
            perm_offsets = np.arange(len(elements)) * n_slots
            permutations[perm_offsets + swap_indices[active_mask]] = 0
    return signatures


def compute_band_hashes(sets: Sets, bands: int, rows_per_band: int) -> np.ndarray:
    """Return one hash per LSH band of each set's signature."""
    signatures = compute_signatures(sets, bands * rows_per_band).reshape(
        -1, bands, rows_per_band
    )
    hashes = arrays.mix(np.arange(1, bands + 1))
    for row in range(rows_per_band):
        hashes = arrays.mix(hashes + signatures[:, :, row])
    return hashes.view(np.int64)


def _intersection_sizes(sets: Sets) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
    shared_mask = arrays.duplicate_mask(sets.values)
    order = np.argsort(sets.values[shared_mask])
    set_indices = sets.owners[shared_mask][order]
    columns = np.cumsum(arrays.run_start_mask(sets.values[shared_mask][order])) - 1
    n_sets = len(sets.sizes)
    n_columns = columns.max(initial=-1) + 1
    intersections = np.zeros((n_sets, n_sets), np.int64)
    for start in range(0, n_columns, _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros(
            (n_sets, min(_MATRIX_COLUMNS, n_columns - start)), np.float32
        )
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def find_similar_pairs(
    differences: Sets, sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of sets whose exact Jaccard similarity is at least `threshold`.

    Each set is represented by its size and its symmetric difference from a common reference set.
    Two sets differ in exactly the same elements as their differences, which are small for near
    duplicates.
    """
    distances = np.add.outer(
        differences.sizes, differences.sizes
    ) - 2 * _intersection_sizes(differences)
    size_sums = np.add.outer(sizes, sizes)
    is_similar = threshold.denominator * (
        size_sums - distances
    ) >= threshold.numerator * (size_sums + distances)
    return np.nonzero(np.triu(is_similar, 1))


def union_find(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges `src` to `dst`."""
    parents = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        unmerged = parents[src] != parents[dst]
        src = parents[src[unmerged]]
        dst = parents[dst[unmerged]]
    return parents
