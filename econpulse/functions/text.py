"""Article text cleaning, and normalized comparison keys for titles, tags and usernames."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from econpulse.functions import ColumnOrName, as_column
from econpulse.schemas import MAX_TITLE_LENGTH

# The classifier's input is defined as this many characters of the cleaned article.
MAX_MODEL_INPUT_CHARS = 512

# The Unicode White_Space characters and the four separators U+001C to U+001F.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]+"
_WHITESPACE_OR_NON_ASCII_PATTERN = r"[^\x21-\x7f\x00-\x08\x0e-\x1b]+"
_PRINTABLE_ASCII_PATTERN = r"\A[ -~]*\z"


def _collapse_whitespace(text: Column, pattern: str) -> Column:
    """Replace each match with one space and trim. Most text is clean and skips the replacement."""
    is_clean = ~text.contains("  ") & text.rlike(_PRINTABLE_ASCII_PATTERN)
    return F.trim(
        F.when(is_clean, text).otherwise(F.regexp_replace(text, pattern, " "))
    )


def cut(text: ColumnOrName, length: int) -> Column:
    return F.substring(text, 1, length)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace, including Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def null_if_empty(text: ColumnOrName) -> Column:
    return F.nullif(as_column(text), F.lit(""))


def clean_text(text: ColumnOrName, max_chars: int = MAX_MODEL_INPUT_CHARS) -> Column:
    """Replace each run of non-ASCII or whitespace characters with a space, trim and truncate."""
    return cut(
        _collapse_whitespace(as_column(text), _WHITESPACE_OR_NON_ASCII_PATTERN),
        max_chars,
    )


def build_model_input(
    title: ColumnOrName, content: ColumnOrName, max_chars: int = MAX_MODEL_INPUT_CHARS
) -> Column:
    """Build the classifier input: cleaned `<title>. <content>`, truncated to `max_chars`."""
    joined = F.concat(
        clean_text(title, max_chars), F.lit(". "), clean_text(content, max_chars)
    )
    return cut(joined, max_chars)


def normalize_title(title: ColumnOrName) -> Column:
    """Return a headline's deduplication key: lowercase, whitespace collapsed, accents preserved.

    Null and blank titles both map to the empty string.
    """
    key = cut(
        F.lower(_collapse_whitespace(as_column(title), _WHITESPACE_PATTERN)),
        MAX_TITLE_LENGTH,
    )
    return F.coalesce(key, F.lit(""))


def normalize_tag(tag: ColumnOrName) -> Column:
    """Strip and lowercase a topic tag; null if the result is empty."""
    return null_if_empty(F.lower(strip(tag)))


def caseless_key(name: ColumnOrName) -> Column:
    """Return a username's comparison key: lowercase, without trailing spaces."""
    return F.lower(F.rtrim(name))


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase words, in order. Digits and punctuation act as separators."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)
