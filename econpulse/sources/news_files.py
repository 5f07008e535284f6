"""Read raw news CSV files by header name, recording each row's source file and row number."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from econpulse.schemas import RAW_NEWS
from econpulse.sources.csv_records import read_csv

log = logging.getLogger(__name__)

# Maps CSV headers to raw news column names.
HEADER_TO_COLUMN = {
    "article_id": "article_id",
    "Title": "title",
    "Tag": "tag",
    "Time": "time_text",
    "Content": "content",
}
REQUIRED_HEADERS = ("Title", "Time", "Content")


class RawNewsReadResult(NamedTuple):
    """The parsed `rows`, plus the `skipped` files and their `missing_headers`."""

    rows: DataFrame
    skipped: DataFrame


def _file_path_from_uri() -> Column:
    """Convert a file URI to the path used in pointers: percent-decoded, without scheme or host."""
    path = F.regexp_replace("uri", r"\A[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))).alias("file_path")


def read_raw_news(
    spark: SparkSession, path: str, pattern: str = "*.csv"
) -> RawNewsReadResult:
    """Recursively read the UTF-8 files under `path` that match `pattern` into a raw news table.

    `row_no` is 1-based within each file. Missing columns and empty strings become null, and other
    text is preserved. Files missing `Title`, `Time` or `Content` are skipped and reported.
    """
    result = read_csv(
        spark,
        path,
        list(HEADER_TO_COLUMN),
        REQUIRED_HEADERS,
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
    )
    if skipped_count := result.skipped.count():
        log.warning(
            "skipping %d news files in %s that lack a required column",
            skipped_count,
            path,
        )
    typed_cols = [
        F.col(header).try_cast(RAW_NEWS.field(name).type).alias(name)
        for header, name in HEADER_TO_COLUMN.items()
    ]
    return RawNewsReadResult(
        result.rows.select(_file_path_from_uri(), "row_no", *typed_cols),
        result.skipped.select(_file_path_from_uri(), "missing_headers"),
    )
