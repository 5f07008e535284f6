"""Multi-pattern search for word sequences in text.

Implements Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994), with words as the
alphabet. A cursor hashes the block of words at the end of the search window. A shift table gives
the distance it can skip; on a zero shift, the block's bucket gives the candidate patterns to
verify word by word.
"""

from dataclasses import dataclass

import numpy as np

from econpulse.llm import arrays
from econpulse.llm.arrays import Spans, Texts

# Words are runs of digits, lowercase ASCII letters and non-ASCII characters.
WORD_BYTES = arrays.byte_class(
    [*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]
)

BLOCK_WORDS = 3

# The scan is vectorized over lanes of this many words, with one cursor per lane.
LANE_WORDS = 256


def _hash_ngrams(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    ngram_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        ngram_hashes = ngram_hashes * arrays.GOLDEN_RATIO_64 + hashes[starts + offset]
    return ngram_hashes


def _extract_word_bytes(
    texts: Texts, words: Spans, selection: np.ndarray
) -> list[bytes]:
    byte_ranges = zip(words.starts[selection].tolist(), words.ends[selection].tolist())
    return [texts.data[start:end] for start, end in byte_ranges]


class PatternTable:
    """Lookup tables for patterns of one length, so short patterns don't limit longer ones' shifts.

    Patterns are sorted by a composite key: the bucket of their last block, then a prefix hash.
    """

    def __init__(
        self,
        length: int,
        starts: np.ndarray,
        items: np.ndarray,
        hashes: np.ndarray,
        ids: np.ndarray,
    ):
        self.length = length
        self.block = min(BLOCK_WORDS, (length + 1) // 2)
        self.bits = min(24, (4 * length * len(starts)).bit_length())
        max_shift = min(length - self.block + 1, 255)
        self.shifts = np.full(1 << self.bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self.shifts[self._buckets(hashes, starts - shift)] = shift

        keys = self._keys(hashes, starts)
        order = np.argsort(keys)
        starts, self.items = starts[order], items[order]
        is_distinct = np.zeros(len(starts), bool)
        for offset in range(length):
            is_distinct |= arrays.run_start_mask(ids[starts + offset])
        self.keys = keys[order][is_distinct]
        self.starts = starts[is_distinct]
        self.item_bounds = np.append(np.flatnonzero(is_distinct), len(starts))

    def stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions with a zero shift, where a pattern may start."""
        end = len(hashes) - self.length + 1
        cursors = np.arange(0, end, LANE_WORDS)
        lane_ends = np.minimum(cursors + LANE_WORDS, end)
        positions = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._buckets(hashes, cursors)]
            positions.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(positions)

    def candidates(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate matches to verify, as parallel arrays of positions and patterns."""
        positions = self.stops(hashes)
        keys = self._keys(hashes, positions)
        lo, hi = (np.searchsorted(self.keys, keys, side) for side in ("left", "right"))
        return np.repeat(positions, hi - lo), arrays.concat_ranges(lo, hi - lo)

    def _buckets(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        suffixes = _hash_ngrams(hashes, starts + self.length - self.block, self.block)
        return suffixes >> 64 - self.bits

    def _keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        prefixes = _hash_ngrams(hashes, starts, self.length - self.block + 1)
        return self._buckets(hashes, starts) << 64 - self.bits | prefixes >> self.bits


@dataclass(frozen=True)
class Matches:
    """A slice's `words`, a `hit` mask of matched words, and sorted distinct (text, item) `pairs`."""

    words: Spans
    hit: np.ndarray
    pairs: np.ndarray


class WindowSearch:
    """Searches texts for every n-gram of `window` words in the given items, ignoring ASCII case.

    A non-empty item shorter than `window` words is matched as a single pattern.
    """

    def __init__(self, items: Texts, window: int):
        items = items.lowered()
        words = items.words(WORD_BYTES)
        self.vocabulary: dict[bytes, int] = {}
        word_bytes = _extract_word_bytes(items, words, np.arange(len(words)))
        self.ids = np.array(
            [
                self.vocabulary.setdefault(word, len(self.vocabulary))
                for word in word_bytes
            ],
            np.int32,
        )
        hashes = items.hashes(words)
        lengths = np.minimum(words.counts, window)
        self.tables = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices = np.flatnonzero(lengths == length)
            ngram_counts = words.counts[item_indices] - length + 1
            starts = arrays.concat_ranges(words.bounds[item_indices], ngram_counts)
            pattern_items = np.repeat(item_indices, ngram_counts)
            self.tables.append(
                PatternTable(length, starts, pattern_items, hashes, self.ids)
            )

    def search(self, texts: Texts) -> Matches:
        texts = texts.lowered()
        words = texts.words(WORD_BYTES)
        hashes = texts.hashes(words)
        text_indices = words.owners
        hit_mask = np.zeros(len(words), bool)
        pairs = [np.empty((0, 2), np.int64)]
        for table in self.tables:
            positions, patterns = table.candidates(hashes)
            is_match = (
                text_indices[positions] == text_indices[positions + table.length - 1]
            )
            is_match &= self._same_words(
                texts, words, positions, table.starts[patterns], table.length
            )
            positions = positions[is_match]
            patterns = patterns[is_match]
            for offset in range(table.length):
                hit_mask[positions + offset] = True
            matched_texts, patterns = np.unique(
                [text_indices[positions], patterns], axis=1
            )
            lo = table.item_bounds[patterns]
            hi = table.item_bounds[patterns + 1]
            matched_items = table.items[arrays.concat_ranges(lo, hi - lo)]
            pairs.append(
                np.column_stack([np.repeat(matched_texts, hi - lo), matched_items])
            )
        return Matches(words, hit_mask, np.unique(np.concatenate(pairs), axis=0))

    def _same_words(
        self,
        texts: Texts,
        words: Spans,
        positions: np.ndarray,
        starts: np.ndarray,
        length: int,
    ) -> np.ndarray:
        """Verify candidates by their word bytes, so hash collisions cannot cause false matches."""
        needs_lookup = np.zeros(len(words), bool)
        for offset in range(length):
            needs_lookup[positions + offset] = True
        ids = np.empty(len(words), np.int32)
        ids[needs_lookup] = [
            self.vocabulary.get(word, -1)
            for word in _extract_word_bytes(texts, words, needs_lookup)
        ]
        is_match = np.ones(len(positions), bool)
        for offset in range(length):
            is_match &= ids[positions + offset] == self.ids[starts + offset]
        return is_match
