"""Repetition-based document quality filters.

The metrics follow Rae et al., "Scaling Language Models" (2021), appendix A: the fraction of
characters in duplicate word n-grams of several sizes, and in duplicate lines. Metrics are
computed per row, so no shuffle is needed.
"""

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from econpulse.llm import arrays
from econpulse.llm.arrays import Spans, Texts
from econpulse.llm.columns import (
    compute_text_metrics,
    unique_column_name,
    flatten_struct,
)

# `n_repeat_words` counts the words covered by repeated n-grams of this size.
REPEAT_NGRAM_SIZE = 3

_SYMBOLS = arrays.byte_class(b"#*$%&|<>")
_WORD_CHARACTER_STARTS = arrays.byte_class(
    value for value in range(256) if arrays.NON_WHITESPACE[value] and value >> 6 != 0b10
)
_COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for minimum document length and maximum repetition.

    The defaults are looser than the paper's, which reject a short article with one duplicate line.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_share: float = 0.3
    max_ngram_shares: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.30, 6: 0.29, 7: 0.28, 8: 0.27, 9: 0.26, 10: 0.25}
    )


def _find_repeated_ngrams(
    word_hashes: np.ndarray, doc_indices: np.ndarray, sizes: Collection[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each size with the start indices and hashes of n-grams repeated within a document.

    The rolling hash is extended by one word per size. Only a repeated n-gram can be the prefix of
    a longer repeated one, so the rest are pruned, which makes the larger sizes cheap.
    """
    starts = np.arange(len(word_hashes))
    ngram_hashes = arrays.mix(doc_indices)
    doc_indices = np.append(doc_indices, -1)
    for size in range(1, max(sizes) + 1):
        within_doc = doc_indices[starts + size - 1] == doc_indices[starts]
        starts = starts[within_doc]
        ngram_hashes = (
            ngram_hashes[within_doc] * arrays.GOLDEN_RATIO_64
            + word_hashes[starts + size - 1]
        )
        if size in sizes:
            is_repeated = arrays.duplicate_mask(ngram_hashes)
            starts = starts[is_repeated]
            ngram_hashes = ngram_hashes[is_repeated]
            yield size, starts, ngram_hashes


def _seen_before_mask(keys: np.ndarray) -> np.ndarray:
    seen = np.ones(len(keys), bool)
    seen[np.unique(keys, return_index=True)[1]] = False
    return seen


def _sum_covered_weights(
    starts: np.ndarray, ends: np.ndarray, prefix_sums: np.ndarray, words: Spans
) -> np.ndarray:
    """Sum the weights of the words in sorted ranges per document, counting overlaps once.

    `prefix_sums[i]` is the total weight of all words before word `i`.
    """
    ends = np.minimum(ends, np.append(starts[1:], len(words)))
    return arrays.segment_sums(
        prefix_sums[ends] - prefix_sums[starts], np.searchsorted(starts, words.bounds)
    )


def _find_duplicate_lines(texts: Texts, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ranges of non-blank lines that duplicate an earlier line in the same text."""
    lines = texts.lines()
    starts, ends = (
        np.searchsorted(words.starts, offsets) for offsets in (lines.starts, lines.ends)
    )
    is_duplicate = _seen_before_mask(texts.hashes(lines) + arrays.mix(lines.owners)) & (
        ends > starts
    )
    return starts[is_duplicate], ends[is_duplicate]


def repetition_measures(texts: Texts, sizes: Collection[int]) -> dict[str, np.ndarray]:
    """Compute the metrics described in `apply_quality_rules` for a slice of texts."""
    words = texts.words()
    word_lengths = np.add.reduceat(
        texts.marks(_WORD_CHARACTER_STARTS), words.starts, dtype=np.int32
    )
    char_offsets = arrays.counts_to_offsets(word_lengths)
    word_chars = np.diff(char_offsets[words.bounds])

    def compute_char_share(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _sum_covered_weights(starts, ends, char_offsets, words) / np.maximum(
            word_chars, 1
        )

    line_starts, line_ends = _find_duplicate_lines(texts, words)
    metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": texts.count(_SYMBOLS),
        "n_dup_lines": np.diff(np.searchsorted(line_starts, words.bounds)),
        "dup_line_share": compute_char_share(line_starts, line_ends),
    }
    repeated_ngrams = _find_repeated_ngrams(
        texts.hashes(words), words.owners, {REPEAT_NGRAM_SIZE, *sizes}
    )
    for size, starts, ngram_hashes in repeated_ngrams:
        if size == REPEAT_NGRAM_SIZE:
            word_offsets = np.arange(len(words) + 1)
            metrics["n_repeat_words"] = _sum_covered_weights(
                starts, starts + size, word_offsets, words
            )
        duplicate_starts = starts[_seen_before_mask(ngram_hashes)]
        metrics[f"dup_{size}gram_share"] = compute_char_share(
            duplicate_starts, duplicate_starts + size
        )
    return metrics


def _add_repetition_struct(
    docs: DataFrame, rules: RepetitionRules
) -> tuple[DataFrame, str]:
    """Return `docs` with a struct column of metrics and rule results, and that column's name."""
    limits = {"dup_line_share": rules.max_line_share}
    limits |= {
        f"dup_{size}gram_share": limit for size, limit in rules.max_ngram_shares.items()
    }
    fields = [f"{name} long" for name in _COUNT_FIELDS] + [
        f"{name} double" for name in limits
    ]
    metrics_fn = partial(repetition_measures, sizes=tuple(rules.max_ngram_shares))
    struct_name = unique_column_name(docs, "_quality")
    metrics = F.col(struct_name)
    base_failed = (metrics.n_words < rules.min_words) | (
        100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
    )
    exceeded = F.array_compact(
        F.array(
            *(F.when(metrics[name] > limit, name) for name, limit in limits.items())
        )
    )
    result_struct = (
        metrics.withField("base_failed", base_failed)
        .withField("exceeded", exceeded)
        .withField("kept", ~base_failed & (F.size(exceeded) == 0))
    )
    metrics_df = docs.withColumn(
        struct_name, compute_text_metrics(metrics_fn, ", ".join(fields))
    )
    return metrics_df.withColumn(struct_name, result_struct), struct_name


def apply_quality_rules(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and a `kept` flag to each document.

    Words are split on ASCII whitespace, and characters are counted as code points within words.

    - `n_words`, `word_chars`, `n_symbols`: counts of words, characters and the symbols `#*$%&|<>`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by repeated trigrams, including the first occurrence.
    - `dup_line_share`, `dup_<n>gram_share`: fraction of characters in lines or n-grams seen earlier.
    - `base_failed`: too few words, or too many repeated words. `exceeded`: shares over their limit.

    A document is kept if it passes both checks. Rows are evaluated independently, so null ids and
    duplicate rows need no special handling. A null or empty text has all-zero metrics and fails;
    long texts are not truncated.
    """
    evaluated_df, struct_name = _add_repetition_struct(docs, rules)
    return flatten_struct(evaluated_df, F.col(struct_name)).drop(struct_name)


def drop_low_quality(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that pass `apply_quality_rules`, without adding any columns."""
    evaluated_df, struct_name = _add_repetition_struct(docs, rules)
    return evaluated_df.filter(F.col(struct_name).kept).drop(struct_name)
