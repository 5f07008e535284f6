"""Text features for the quality classifier: character classes, word lengths and n-gram repetition."""

import string

import numpy as np
from pyspark.sql import Column

from econpulse.llm import arrays
from econpulse.llm.arrays import Texts
from econpulse.llm.columns import compute_text_metrics

# Each byte class yields one feature: the fraction of a text's bytes in that class.
BYTE_CLASSES = {
    "letters": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "quotes": b"\"'()-",
    "symbols": b"#*$%&@^~`",
    "separators": b"|/\\_=+",
    "brackets": b"<>[]{}",
}

# Maximum length of a short word and minimum length of a long word, in bytes.
SHORT_WORD, LONG_WORD = 3, 20

# Word n-gram sizes used for the repetition features.
NGRAM_SIZES = (2, 3, 5)

FEATURES = (
    *BYTE_CLASSES,
    "short_words",
    "long_words",
    *(f"repeated_{n}grams" for n in NGRAM_SIZES),
)

_BYTE_CLASS_MATRIX = np.array(
    [list(arrays.byte_class(chars)) for chars in BYTE_CLASSES.values()]
).T


def compute_feature_matrix(texts: Texts) -> np.ndarray:
    """Return one row of `FEATURES` per text, each a fraction in [0, 1] of its bytes or words."""
    histograms = [
        np.bincount(np.frombuffer(row, np.uint8), minlength=256) for row in texts.rows
    ]
    n_bytes = np.maximum(np.diff(texts.bounds) - 1, 1)
    byte_fractions = np.array(histograms) @ _BYTE_CLASS_MATRIX / n_bytes[:, None]
    words = texts.words()
    lengths = words.ends - words.starts
    hashes = texts.hashes(words)
    text_indices = words.owners
    word_masks = [lengths <= SHORT_WORD, lengths >= LONG_WORD]
    ngram_hashes = arrays.mix(text_indices)
    remaining_words = words.bounds[text_indices + 1] - np.arange(len(words))
    for n in range(1, max(NGRAM_SIZES) + 1):
        ngram_hashes = ngram_hashes * arrays.GOLDEN_RATIO_64 + np.roll(
            hashes, 1 - n
        ) * (remaining_words >= n)
        if n in NGRAM_SIZES:
            word_masks.append(arrays.duplicate_mask(ngram_hashes))
    counts = np.column_stack(
        [arrays.segment_sums(mask, words.bounds) for mask in word_masks]
    )
    return np.hstack([byte_fractions, counts / np.maximum(words.counts, 1)[:, None]])


def _extract_feature_batch(texts: Texts) -> dict:
    values = compute_feature_matrix(texts).astype(np.float32).ravel()
    return {
        "features": arrays.to_list_array(values, np.full(len(texts), len(FEATURES)))
    }


def text_features() -> Column:
    """Return an array column of `FEATURES` for the full `text`; all zeros if it is null or empty."""
    return compute_text_metrics(
        _extract_feature_batch, "features array<float>"
    ).features
