"""Vectorized NumPy helpers for processing text as bytes, words and hashes on executors."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text a task processes at a time, to bound memory use. Longer texts are not split.
SLICE_BYTES = 1 << 20

# An odd multiplier (2^64 divided by the golden ratio) for rolling hashes and random streams.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(byte_values: Iterable[int]) -> bytes:
    """Build a lookup table for `Texts.marks` that matches the given byte values."""
    byte_values = set(byte_values)
    return bytes(value in byte_values for value in range(256))


NON_WHITESPACE = byte_class(set(range(256)) - set(b" \t\n\v\f\r"))


def mix(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values (the bijective SplitMix64 finalizer)."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at `starts[i]`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of the values between each pair of consecutive offsets."""
    return np.diff(counts_to_offsets(values)[offsets])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    order = np.argsort(values)
    is_run_start = run_start_mask(values[order])
    is_duplicate = np.empty(len(values), bool)
    is_duplicate[order] = ~(is_run_start & np.roll(is_run_start, -1))
    return is_duplicate


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


@dataclass(frozen=True)
class Spans:
    """Byte ranges, such as words. Text `i` has the spans at indices `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


class Texts:
    """A batch of UTF-8 texts in one buffer, each terminated by a newline."""

    def __init__(self, rows: list[bytes]):
        self.rows = rows
        self.data = b"\n".join([*rows, b""])
        self.bounds = counts_to_offsets([len(row) + 1 for row in rows])

    def __len__(self) -> int:
        return len(self.rows)

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased and all other characters unchanged."""
        return Texts([row.lower() for row in self.rows])

    def marks(self, byte_table: bytes) -> np.ndarray:
        """Return a mask of the bytes that match a `byte_class` table."""
        return np.frombuffer(self.data.translate(byte_table), bool)

    def count(self, byte_table: bytes) -> np.ndarray:
        """Count the bytes in each text that match a `byte_class` table."""
        return np.array(
            [row.translate(byte_table).count(1) for row in self.rows], np.int64
        )

    def words(self, word_bytes: bytes = NON_WHITESPACE) -> Spans:
        """Return the maximal runs of bytes in a `byte_class`, which must exclude newline."""
        boundaries = np.flatnonzero(np.diff(self.marks(word_bytes), prepend=False))
        return self._spans(boundaries[::2].copy(), boundaries[1::2].copy())

    def lines(self) -> Spans:
        ends = np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord("\n"))
        return self._spans(np.concatenate([[0], ends + 1])[:-1], ends)

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span, reading them in 8-byte chunks."""
        chunks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        lengths = spans.ends - spans.starts
        hashes = mix(chunks[spans.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.astype(np.uint64) * GOLDEN_RATIO_64
        long_spans = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, n_tail_chunks)
        offsets = 8 * concat_ranges(1, n_tail_chunks)
        tail_chunks = (
            chunks[spans.starts[span_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
        )
        np.add.at(hashes, span_idx, mix(tail_chunks ^ mix(offsets)))
        return mix(hashes)

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))


def iter_text_slices(
    column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES
) -> Iterator[Texts]:
    """Yield a column's texts in order, in slices of about `slice_bytes`. Nulls become empty."""
    rows, buffered_bytes = [], 0
    for value in column:
        rows.append(value.as_buffer().to_pybytes() if value.is_valid else b"")
        # Add a fixed per-row overhead to limit the row count in slices of short texts.
        buffered_bytes += len(rows[-1]) + 256
        if buffered_bytes >= slice_bytes:
            yield Texts(rows)
            rows, buffered_bytes = [], 0
    if rows:
        yield Texts(rows)
