"""Token ids from the `tokenizers` library, without encoding the same word again and again."""

import os
import re
import string
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from econpulse.llm import arrays
from econpulse.llm.arrays import Texts

# Per-worker cache limits: the number of slots, and the maximum bytes and ids of a cached piece.
CACHE_SLOTS = 1 << 20
_MAX_CACHED_BYTES = 23
_MAX_CACHED_IDS = 10

_PIECES_PER_TEXT = 64
_TEXTS_PER_CALL = 256

_SEPARATORS = arrays.byte_class(b" \n")
_VISIBLE_BYTES = arrays.byte_class(range(0x21, 0x100))
_LETTERS = arrays.byte_class(string.ascii_letters.encode())
_PUNCTUATION = arrays.byte_class(b".,;:!?")

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = arrays.byte_class(b"\xc2\xe1\xe2\xe3")


def _supports_piecewise_encoding(tokenizer: Tokenizer) -> bool:
    """Check that the tokenizer splits wherever `_find_piece_starts` does and covers every byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(tokenizer.model, BPE)
        and not (
            tokenizer.model.continuing_subword_prefix
            or tokenizer.model.end_of_word_suffix
        )
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and not any(token.lstrip or token.rstrip for token in added_tokens)
        and not any(re.search(r"[\s.,;:!?]", token.content) for token in added_tokens)
    )


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token of a byte-level tokenizer, indexed by token id."""
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(token.content.encode())
    return lengths


def _find_piece_starts(texts: Texts) -> np.ndarray:
    """Return a byte mask of whitespace after a visible character and punctuation after a letter."""
    is_space_lead = texts.marks(_UNICODE_SPACE_LEAD_BYTES)
    is_visible = (
        texts.marks(_VISIBLE_BYTES)
        & ~np.roll(is_space_lead, 1)
        & ~np.roll(is_space_lead, 2)
    )
    is_space_boundary = texts.marks(_SEPARATORS) & np.roll(is_visible, 1)
    return is_space_boundary | texts.marks(_PUNCTUATION) & np.roll(
        texts.marks(_LETTERS), 1
    )


def _to_bytes_and_offsets(pieces: pa.LargeBinaryArray) -> tuple[bytes, np.ndarray]:
    _, offsets, data = pieces.buffers()
    return data.to_pybytes(), np.frombuffer(offsets, np.int64, len(pieces) + 1)


def _cache_keys(pieces: pa.LargeBinaryArray) -> np.ndarray:
    """Pack each piece's leading bytes and length into a row of 64-bit integers."""
    (data, offsets), key_width = _to_bytes_and_offsets(pieces), _MAX_CACHED_BYTES + 1
    lengths = np.minimum(np.diff(offsets), key_width).astype(np.uint8)
    padded = np.frombuffer(data + bytes(key_width), np.uint8)
    keys = np.lib.stride_tricks.sliding_window_view(padded, key_width)[offsets[:-1]]
    keys *= np.arange(key_width, dtype=np.uint8) < lengths[:, None]
    keys[:, -1] = lengths
    return keys.view(np.uint64)


def _used_id_mask(entries: np.ndarray) -> np.ndarray:
    """Return a mask of the populated positions in each cache entry's `ids` array."""
    return np.arange(_MAX_CACHED_IDS, dtype=np.uint32) < entries["count"][:, None]


class Encoder:
    """Caching encoder that matches the library's output on full texts, with no special tokens added.

    A byte-level tokenizer encodes each word independently, so texts are split into words and only
    cache misses go to the library. The cache is fixed-size and direct-mapped: a word overwrites
    the slot it hashes to, and lookups compare its bytes. Other tokenizers encode full texts.
    """

    def __init__(self, tokenizer_json: str, slots: int = CACHE_SLOTS):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = _supports_piecewise_encoding(self.tokenizer)
        self.token_bytes = _token_byte_lengths(self.tokenizer)
        id_dtype = np.min_scalar_type(len(self.token_bytes) - 1)
        key_field = ("key", np.uint64, (_MAX_CACHED_BYTES + 1) // 8)
        self.cache = np.zeros(
            slots, [key_field, ("ids", id_dtype, _MAX_CACHED_IDS), ("count", np.uint32)]
        )

    def encode(self, texts: Texts, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `eos_id` after each text, and the count per text.

        Invalid UTF-8 bytes are decoded as replacement characters.
        """
        texts = Texts([row.decode(errors="replace").encode() for row in texts.rows])
        if not self.by_word:
            rows = [
                np.array([*ids, eos_id], np.uint32) for ids in self._each(texts.rows)
            ]
            return np.concatenate(rows), np.array([len(row) for row in rows])
        separators = texts.bounds[1:] - 1
        is_piece_start = _find_piece_starts(texts)
        is_piece_start[texts.bounds[:-1]] = is_piece_start[separators] = True
        offsets = np.append(np.flatnonzero(is_piece_start), len(is_piece_start))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(texts.data)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        pieces = pieces.dictionary_encode()

        ids, starts, counts = self._ids_of(pieces.dictionary)
        dict_indices = pieces.indices.to_numpy()
        last_pieces = np.searchsorted(offsets, separators)
        starts = starts[dict_indices]
        counts = counts[dict_indices]
        starts[last_pieces], counts[last_pieces] = len(ids), 1
        ids = np.append(ids, np.uint32(eos_id))[arrays.concat_ranges(starts, counts)]
        return ids, arrays.segment_sums(counts, np.append(0, last_pieces + 1))

    def _ids_of(
        self, pieces: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode distinct pieces via the cache; return the ids and each piece's offset and count."""
        keys = _cache_keys(pieces)
        slots = reduce(
            lambda acc, key_part: arrays.mix(acc + key_part), keys.T, 0
        ) % len(self.cache)
        entries = self.cache[slots]
        is_hit = (entries["key"] == keys).all(axis=1)
        hits = entries[is_hit]
        misses = pieces.filter(~is_hit)
        miss_ids, miss_counts = self._from_library(misses)

        is_cacheable = (pc.binary_length(misses).to_numpy() <= _MAX_CACHED_BYTES) & (
            miss_counts <= _MAX_CACHED_IDS
        )
        new_entries = np.zeros(is_cacheable.sum(), self.cache.dtype)
        new_entries["key"], new_entries["count"] = (
            keys[~is_hit][is_cacheable],
            miss_counts[is_cacheable],
        )
        new_entries["ids"][_used_id_mask(new_entries)] = miss_ids[
            np.repeat(is_cacheable, miss_counts)
        ]
        self.cache[slots[~is_hit][is_cacheable]] = new_entries

        counts = np.append(hits["count"], miss_counts)
        positions = (
            np.where(is_hit, np.cumsum(is_hit), len(hits) + np.cumsum(~is_hit)) - 1
        )
        ids = np.append(hits["ids"][_used_id_mask(hits)], miss_ids)
        return ids, arrays.counts_to_offsets(counts)[positions], counts[positions]

    def _from_library(
        self, pieces: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces with the library; return the concatenated ids and the count per piece.

        The library has a fixed overhead per text, so pieces stay concatenated where it would split
        them anyway. Token byte lengths then map each token back to its piece.
        """
        data, offsets = _to_bytes_and_offsets(pieces)
        must_split = ~_find_piece_starts(Texts([data]))[offsets]
        must_split[::_PIECES_PER_TEXT] = must_split[-1] = True
        chunks = (
            data[start:end] for start, end in pairwise(offsets[must_split].tolist())
        )
        ids = np.fromiter(chain.from_iterable(self._each(chunks)), np.uint32)
        return ids, np.diff(
            np.searchsorted(arrays.counts_to_offsets(self.token_bytes[ids]), offsets)
        )

    def _each(self, texts: Iterable[bytes]) -> Iterator[list[int]]:
        for batch in batched(map(bytes.decode, texts), _TEXTS_PER_CALL):
            for encoding in self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids
