"""Brute-force reference implementations of the operators, kept as simple as possible."""

import hashlib
import re
from collections import Counter
from itertools import combinations

WHITE_SPACE = " \t\n\v\f\r"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(f"[^{WHITE_SPACE}]+", text or "")


def sliding_windows(sequence: list, size: int) -> list[tuple]:
    return [
        tuple(sequence[start : start + size])
        for start in range(len(sequence) - size + 1)
    ]


def compute_repetition_counts(text: str | None) -> tuple:
    """Return the repetition metrics for a text.

    In order: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`, `base_failed`.
    """
    text, tokens = text or "", words(text)
    lines = [line for line in text.split("\n") if words(line)]
    trigrams = sliding_windows(tokens, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens),
    )


def compute_ngram_fraction(text: str | None, size: int) -> float:
    tokens, seen, covered = words(text), set(), set()
    for start, ngram in enumerate(sliding_windows(tokens, size)):
        if ngram in seen:
            covered.update(range(start, start + size))
        seen.add(ngram)
    return sum(len(tokens[i]) for i in covered) / max(sum(map(len, tokens)), 1)


def without_common_lines(rows: list[tuple], min_docs: int) -> list[tuple]:
    """Return the id, `n_lines`, `n_dropped` and remaining text for each (id, text) row."""

    def normalize(line: str) -> str:
        return lower(line.strip(WHITE_SPACE))

    doc_counts = Counter(
        key
        for _, text in set(rows)
        for key in set(map(normalize, (text or "").split("\n")))
        if key
    )
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if doc_counts[normalize(line)] < min_docs]
        result.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return result


def contamination(
    texts: list[str | None], items: list[tuple], window: int = 13
) -> list[tuple]:
    """Return the word count, matched word positions and sorted matched item ids for each text."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    patterns = {}
    for item_id, text in items:
        if tokens := tokenize(text):
            for pattern in sliding_windows(tokens, min(window, len(tokens))):
                patterns.setdefault(pattern, set()).add(item_id)
    result, sizes = [], set(map(len, patterns))
    for tokens in map(tokenize, texts):
        hit_positions, item_ids = set(), set()
        for size in sizes:
            for start, candidate in enumerate(sliding_windows(tokens, size)):
                if candidate in patterns:
                    hit_positions.update(range(start, start + size))
                    item_ids |= patterns[candidate]
        result.append(
            (len(tokens), sorted(hit_positions), sorted(map(str, item_ids - {None})))
        )
    return result


def shingles(text: str | None, size: int) -> set[tuple]:
    tokens = words(lower(text))
    return set(sliding_windows(tokens, min(size, len(tokens)))) if tokens else set()


def near_duplicates(rows: list[tuple], size: int, threshold_pct: int) -> list[tuple]:
    """Cluster (id, text) rows by all-pairs Jaccard similarity.

    Return the id, `n_shingles`, `component_id` and `kept` for each row.
    """
    shingle_sets, labels = [shingles(text, size) for _, text in rows], list(
        range(len(rows))
    )
    for i, j in combinations(range(len(rows)), 2):
        smaller, larger = sorted((len(shingle_sets[i]), len(shingle_sets[j])))
        if (
            smaller
            and labels[i] != labels[j]
            and 100 * smaller >= threshold_pct * larger
        ):
            overlap = len(shingle_sets[i] & shingle_sets[j])
            if 100 * overlap >= threshold_pct * (smaller + larger - overlap):
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    min_ids = {}
    for (doc_id, _), label in zip(rows, labels):
        if doc_id is not None:
            min_ids[label] = min(doc_id, min_ids.get(label, doc_id))
    return [
        (doc_id, len(doc_shingles), min_ids.get(label), doc_id == min_ids.get(label))
        for (doc_id, _), doc_shingles, label in zip(rows, shingle_sets, labels)
    ]


def compute_mixing_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    targets = {}
    remaining = budget * sum(sizes.values())
    while unallocated := [
        source for source in sizes if source not in targets and weights[source]
    ]:
        scale = remaining / sum(weights[source] for source in unallocated)
        capped = [
            source
            for source in unallocated
            if scale * weights[source] > max_epochs * sizes[source]
        ]
        for source in capped or unallocated:
            targets[source] = min(scale * weights[source], max_epochs * sizes[source])
            remaining -= targets[source]
    return dict.fromkeys(sizes, 0.0) | targets
