"""DuckDB SQL for the reports with an exact SQL equivalent, comparing text instead of hashes."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TRANSLATE_ARGS = f"'{ascii_uppercase}', '{ascii_lowercase}'"

COMMON_LINE_REPORT = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split
),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'), {_LOWERCASE_TRANSLATE_ARGS}
    ) AS content
    FROM lines
),
judged AS (
    SELECT *, content <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY content) >= 10 AS common
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (common) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT common), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""


def _extract_words_sql(pattern: str) -> str:
    return f"regexp_extract_all(translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}), '{pattern}')"


_ALPHANUMERIC_WORDS = _extract_words_sql(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_WHITESPACE_SPLIT_WORDS = _extract_words_sql(r"[^ \t-\r]+")

CONTAMINATION_REPORT = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 13) AS width
    FROM benchmark
    WHERE width > 0
),
windows AS (
    SELECT item_id, unnest([
        array_to_string(words[first : first + width - 1], ' ')
        FOR first IN range(1, len(words) - width + 2)
    ]) AS phrase
    FROM items
),
passages AS (
    SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS start, unnest([
        array_to_string(words[first : first + width - 1], ' ')
        FOR first IN range(1, len(words) - width + 2)
    ]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM docs)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS position
    FROM passages JOIN windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[first : first + 2], ' ')
        FOR first IN range(1, greatest(len(words) - 2, least(len(words), 1)) + 1)
    ]) AS shingles
    FROM (SELECT doc_id, {_WHITESPACE_SPLIT_WORDS} AS words FROM documents)
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner
    FROM members one JOIN members other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reach.doc_id, partner FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, component_id = doc_id AS kept
FROM (SELECT doc_id, len(shingles) AS n_shingles FROM sets) JOIN reach USING (doc_id)
GROUP BY doc_id, n_shingles
"""
