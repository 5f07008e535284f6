"""Patched frame-of-reference (PFOR) codec for sequences of unsigned 32-bit integers.

See Zukowski et al., "Super-Scalar RAM-CPU Cache Compression" (2006). A block stores up to 128 values
as offsets from their minimum, bit-packed at the width required by a given percentile. Wider offsets
are exceptions, whose high bits are patched in after unpacking. The block layout is:

| Bytes                    | Content                                                        |
| ------------------------ | -------------------------------------------------------------- |
| 4                        | minimum, little-endian                                         |
| 1, 1, 1, 1               | count, bit width, number of exceptions, bytes per patch        |
| width x ceil(count / 8)  | bit planes, lowest first, each packing the offsets LSB-first   |
| exceptions x (1 + patch) | each exception's position, then its high bits, little-endian   |

Encoding and decoding are vectorized, with blocks as the rows of a matrix padded to the largest one.
"""

import numpy as np

from econpulse.llm import arrays

BLOCK_SIZE = 128

HEADER_DTYPE = np.dtype(
    [
        ("minimum", "<u4"),
        ("count", "u1"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("patch_bytes", "u1"),
    ]
)
_PLANE_BYTES = BLOCK_SIZE // 8
_EXCEPTION_DTYPE = np.dtype([("position", "u1"), ("high", "<u4")])


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _prefix_mask(counts: np.ndarray, n_columns: int) -> np.ndarray:
    """Return a boolean matrix with the first `counts[i]` of `n_columns` entries set in row i."""
    return np.arange(n_columns, dtype=np.uint8) < counts[:, None]


def _stored_byte_masks(headers: np.ndarray) -> list[np.ndarray]:
    """Return masks of the non-padding bytes in the header, bit plane and exception matrices."""

    def section_mask(
        counts: np.ndarray, item_sizes: np.ndarray, max_item_size: int
    ) -> np.ndarray:
        mask = (
            _prefix_mask(counts, counts.max())[:, :, None]
            & _prefix_mask(item_sizes, max_item_size)[:, None, :]
        )
        return mask.reshape(len(headers), -1)

    return [
        np.ones((len(headers), HEADER_DTYPE.itemsize), bool),
        section_mask(headers["width"], (headers["count"] + 7) // 8, _PLANE_BYTES),
        section_mask(
            headers["exceptions"], 1 + headers["patch_bytes"], _EXCEPTION_DTYPE.itemsize
        ),
    ]


def block_counts(lengths: np.ndarray) -> np.ndarray:
    """Return the number of blocks needed for each sequence length."""
    return -(-lengths // BLOCK_SIZE)


def encode(
    values: np.ndarray, lengths: np.ndarray, percentile: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode concatenated non-empty sequences; return the bytes and each block's size in bytes.

    Every sequence starts a new block.
    """
    n_blocks = block_counts(lengths)
    counts = np.repeat(lengths, n_blocks) - BLOCK_SIZE * arrays.concat_ranges(
        0, n_blocks
    )
    counts, rows = np.minimum(counts, BLOCK_SIZE), np.arange(len(counts))
    headers = np.zeros(len(counts), HEADER_DTYPE)
    headers["count"] = counts
    headers["minimum"] = np.minimum.reduceat(
        values, arrays.counts_to_offsets(counts)[:-1]
    )
    offsets = np.zeros((len(counts), BLOCK_SIZE), np.uint32)
    value_mask = _prefix_mask(headers["count"], BLOCK_SIZE)
    offsets[value_mask] = values - np.repeat(headers["minimum"], counts)

    sorted_offsets = np.sort(offsets, axis=1)
    widths = _bit_lengths(sorted_offsets[rows, -1 - counts * (100 - percentile) // 100])
    headers["width"] = widths
    headers["patch_bytes"] = (_bit_lengths(sorted_offsets[:, -1]) - widths + 7) // 8
    planes = np.empty((len(counts), widths.max(), _PLANE_BYTES), np.uint8)
    for bit in range(widths.max()):
        if bit % 8 == 0:
            octets = (offsets >> bit).astype(np.uint8).ravel()
        plane = np.packbits(octets & 1 << bit % 8, bitorder="little")
        planes[:, bit] = plane.reshape(-1, _PLANE_BYTES)

    high_bits = offsets >> headers["width"][:, None]
    block_indices, positions = np.divmod(np.flatnonzero(high_bits > 0), BLOCK_SIZE)
    exception_counts = np.bincount(block_indices, minlength=len(counts))
    headers["exceptions"] = exception_counts
    exceptions = np.zeros((len(counts), exception_counts.max()), _EXCEPTION_DTYPE)
    exception_mask = _prefix_mask(exception_counts, exception_counts.max())
    exceptions["position"][exception_mask], exceptions["high"][exception_mask] = (
        positions,
        high_bits[block_indices, positions],
    )

    sections = [
        section.view(np.uint8).reshape(len(counts), -1)
        for section in (headers, planes, exceptions)
    ]
    stored_mask = np.hstack(_stored_byte_masks(headers))
    return np.hstack(sections)[stored_mask], np.count_nonzero(stored_mask, axis=1)


def decode(data: np.ndarray, block_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the blocks in `data`; return the values and the number of values per block."""
    headers = (
        data[block_starts[:, None] + np.arange(HEADER_DTYPE.itemsize)]
        .view(HEADER_DTYPE)
        .ravel()
    )
    section_masks = _stored_byte_masks(headers)
    stored_mask = np.hstack(section_masks)
    padded_blocks = np.zeros(stored_mask.shape, np.uint8)
    padded_blocks[stored_mask] = data
    _, planes, exceptions = np.hsplit(
        padded_blocks, np.cumsum([mask.shape[1] for mask in section_masks[:2]])
    )

    values = np.zeros((len(headers), BLOCK_SIZE), "<u4")
    max_width = int(headers["width"].max())
    for shift in range(0, max_width, 8):
        octets = np.zeros(values.size, np.uint8)
        for bit in range(shift, min(shift + 8, max_width)):
            plane = planes[:, bit * _PLANE_BYTES : (bit + 1) * _PLANE_BYTES]
            octets += np.unpackbits(plane, bitorder="little") * (1 << bit - shift)
        values |= octets.reshape(values.shape).astype(np.uint32) << shift

    exception_mask = _prefix_mask(headers["exceptions"], headers["exceptions"].max())
    patches = exceptions.flatten().view(_EXCEPTION_DTYPE)[exception_mask.ravel()]
    block_indices = np.repeat(np.arange(len(headers)), headers["exceptions"])
    values[block_indices, patches["position"]] |= (
        patches["high"] << headers["width"][block_indices]
    )
    values += headers["minimum"][:, None]
    return values[_prefix_mask(headers["count"], BLOCK_SIZE)], headers["count"]
