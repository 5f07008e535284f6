"""Detect license statements by sentence matching, using only Spark SQL.

The method follows German et al., "A Sentence-Matching Method for Automatic License
Identification of Source Code Files" (2010). Each sentence is normalized and mapped to the ids of
known license sentences, then ordered rules are matched against the sequence of ids. Documents are
scanned within their partitions, with no shuffle.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from econpulse.llm import license_rules as known
from econpulse.llm.columns import let, flatten_struct

# Placeholder id for an unrecognized sentence of four or more words.
OTHER = "_"

# A sentence ends at terminal punctuation (except in abbreviations), or at a blank line or empty
# comment line. A single line break does not end it, since license text is usually hard-wrapped.
_SENTENCE_END = r"[.!?](?<!\bv\.|\bver\.|\binc\.|\bltd\.)\s+|\n[ \t\r#*/]*+\n"


def _has_keyword(text: Column) -> Column:
    return reduce(or_, map(text.contains, known.KEYWORDS))


def normalize_sentence(sentence: Column) -> Column:
    """Strip punctuation from a lowercase sentence and normalize the spelling of license names."""
    cleaned = F.replace(sentence, F.lit("©"), F.lit(" copyright "))
    cleaned = F.trim(F.regexp_replace(cleaned, r"[^\p{L}\p{N}]+", " "))
    return reduce(
        lambda text, pair: F.regexp_replace(text, *pair),
        known.SPELLING_REPLACEMENTS.items(),
        cleaned,
    )


def _match_sentence_ids(normalised: Column) -> Column:
    """Return the ids of the patterns that match a normalized sentence, ordered by position."""
    matches = [
        F.struct(
            F.regexp_instr(normalised, F.lit(rf"\b(?:{pattern})\b")).alias("at"),
            F.lit(sentence_id).alias("id"),
        )
        for sentence_id, pattern in known.SENTENCE_PATTERNS.items()
    ]
    return F.sort_array(F.filter(F.array(*matches), lambda match: match.at > 0)).id


def sentence_sequence(text: Column) -> Column:
    """Return a text's sentence ids in order, with `OTHER` for unrecognized sentences."""

    def classify_sentence(sentence: Column) -> Column:
        ids = F.when(
            _has_keyword(sentence),
            let(normalize_sentence(sentence), _match_sentence_ids),
        )
        # Skip short fragments so that a list number or name between clauses does not break a match.
        placeholder = F.when(
            sentence.rlike(r"\S\s++\S++\s++\S++\s++\S"), F.lit([OTHER])
        )
        return F.coalesce(
            let(ids, lambda matched: F.when(F.size(matched) > 0, matched)),
            placeholder,
            F.array(),
        )

    def build_sequence(lower_text: Column) -> Column:
        ids_per_sentence = F.transform(
            F.split(lower_text, _SENTENCE_END), classify_sentence
        )
        return F.when(_has_keyword(lower_text), F.flatten(ids_per_sentence)).otherwise(
            F.array()
        )

    return let(F.lower(text), build_sequence)


def _build_rule_pattern(sentence_ids: str) -> str:
    tokens = f"{known.PREAMBLE} {sentence_ids}".split()
    return "".join(
        f"(?: {token.rstrip('?')}\\b){'?' * token.endswith('?')}" for token in tokens
    )


def _drop_implied_rights_reserved(names: Column) -> Column:
    is_implied = F.arrays_overlap(
        names, F.lit(list(known.LICENSES_WITH_RIGHTS_RESERVED))
    )
    return F.when(is_implied, F.array_remove(names, known.RIGHTS_RESERVED)).otherwise(
        names
    )


def match_licenses(sequence: Column) -> Column:
    """Return the distinct licenses matched in a `sentence_sequence`, in order of appearance."""
    annotated = F.concat(F.lit(" "), F.array_join(sequence, " "))
    for pattern in known.EXTRA_COPYRIGHT_PATTERNS:
        annotated = F.regexp_replace(annotated, pattern, "")
    for name, _, sentence_ids in known.RULES:
        annotated = F.regexp_replace(
            annotated, _build_rule_pattern(sentence_ids), f" <{name}>"
        )
    names = F.array_distinct(F.regexp_extract_all(annotated, F.lit("<([^>]+)>")))
    return F.when(
        F.size(sequence) > 0, let(names, _drop_implied_rights_reserved)
    ).otherwise(F.array())


def _license_category(licenses: Column, sentence_ids: Column) -> Column:
    category_matches = [
        F.when(F.arrays_overlap(licenses, F.lit(names)), category)
        for category in known.CATEGORIES
        if (
            names := [
                name
                for name, rule_category, _ in known.RULES
                if rule_category == category
            ]
        )
    ]
    return F.coalesce(
        *category_matches, F.when(F.size(sentence_ids) > 0, "unknown").otherwise("none")
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add columns describing the licenses declared anywhere in each `text`.

    - `licenses`: license names in order of appearance, as SPDX identifiers where available.
    - `license_category`: the most restrictive of their `license_rules.CATEGORIES`; "unknown" if
      license sentences are found but match no rule, and "none" if none are found.
    - `license_sentences`: the ids of the recognized sentences, as supporting evidence.

    Rows are scanned independently, so null ids and duplicate rows need no special handling. Null
    or empty text produces empty arrays and "none". Mere mentions of a license and negated
    statements do not count as declarations.
    """

    def build_result(sequence: Column) -> Column:
        sentence_ids = F.array_remove(sequence, OTHER)
        return let(
            match_licenses(sequence),
            lambda licenses: F.struct(
                licenses.alias("licenses"),
                _license_category(licenses, sentence_ids).alias("license_category"),
                sentence_ids.alias("license_sentences"),
            ),
        )

    return flatten_struct(docs, let(sentence_sequence(F.col("text")), build_result))
