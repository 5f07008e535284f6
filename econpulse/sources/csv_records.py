"""Splittable reader for CSV files with differing headers and multi-line fields.

Spark's multi-line CSV source applies one header to all files, has no row numbers, rewrites CRLF
inside fields and reads each file in a single task. This reader loads files as lines and groups them
into chunks. Whether a chunk starts inside a quoted field depends on all preceding chunks, so each
chunk is first parsed for both start states. A window over the small per-chunk summaries then
resolves the actual state.

A quote opens a quoted field only at the start of the field, and is escaped by doubling inside it.
Anywhere else it is a literal character.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from econpulse.functions.text import null_if_empty
from econpulse.operators.joins import broadcast_if_small
from econpulse.session import materialize

LINES_PER_CHUNK = 1024

_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"?'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,\n]*+"
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

_CHUNK_KEY = ["uri", "block", "chunk"]


class CsvReadResult(NamedTuple):
    """The parsed `rows`, plus the `uri` and `missing_headers` of each `skipped` file."""

    rows: DataFrame
    skipped: DataFrame


def _group_lines_into_chunks(lines: DataFrame) -> DataFrame:
    """Concatenate consecutive lines into `text` chunks, ordered per file by `block` and `chunk`."""
    numbered_lines = lines.select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_id"),
        F.concat("value", F.lit("\n")).alias("line"),
    )
    chunk_id = F.expr(f"line_id div {LINES_PER_CHUNK}").alias("chunk")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_id", "line")))
    return numbered_lines.groupBy("uri", "block", chunk_id).agg(
        F.array_join(sorted_lines.line, "").alias("text")
    )


def _pieces(starts_in_quotes: Column) -> Column:
    """Split a chunk into records. Only a record continued in the next chunk ends in a line feed."""
    text = F.when(starts_in_quotes, F.concat(F.lit('"'), "text")).otherwise(
        F.col("text")
    )
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def _compute_chunk_boundaries(chunks: DataFrame) -> DataFrame:
    """Return each chunk's start and end quote state (`inside`, `ends_inside`) and first `row_no`."""
    summaries = chunks.select(
        *_CHUNK_KEY,
        _pieces(F.lit(False)).alias("out"),
        _pieces(F.lit(True)).alias("in"),
    )
    for start_state in ("out", "in"):
        ends_in_quotes = (
            F.try_element_at(start_state, F.lit(-1)).endswith("\n").eqNullSafe(True)
        )
        summaries = summaries.withColumns(
            {
                f"open_{start_state}": ends_in_quotes,
                f"count_{start_state}": F.size(start_state),
            }
        ).drop(start_state)

    # Each chunk either resets the quote state regardless of how it starts, keeps it, or toggles it.
    running_window = Window.partitionBy("uri").orderBy("block", "chunk")
    open_out = F.col("open_out")
    open_in = F.col("open_in")
    flipped = F.col("flipped")
    last_reset_state = F.last(
        F.when(open_out == open_in, open_out != flipped), ignorenulls=True
    )
    records_started = F.when(F.col("inside"), F.col("count_in") - 1).otherwise(
        F.col("count_out")
    )
    first_row_no = (
        F.sum(records_started).over(running_window)
        - records_started
        - F.col("inside").cast("int")
    )
    return (
        summaries.withColumn(
            "flipped", F.count_if(open_out & ~open_in).over(running_window) % 2 == 1
        )
        .withColumn(
            "ends_inside",
            last_reset_state.over(running_window).eqNullSafe(True) != flipped,
        )
        .withColumn("inside", F.lag("ends_inside", default=False).over(running_window))
        .select(*_CHUNK_KEY, "inside", "ends_inside", first_row_no.alias("row_no"))
    )


def _parse_records(chunks: DataFrame) -> DataFrame:
    """Parse chunks into `uri`, `row_no` and `fields`. Only records that span chunks are shuffled."""
    fragment = F.col("piece")
    is_continuation = F.col("inside") & (F.col("place") == 0)

    def explode_fragments(df: DataFrame) -> DataFrame:
        df = df.select(
            "*", F.posexplode(_pieces(F.col("inside"))).alias("place", "piece")
        )
        return df.select(
            *_CHUNK_KEY,
            (F.col("row_no") + F.col("place")).alias("row_no"),
            F.when(is_continuation, F.substr(fragment, F.lit(2)))
            .otherwise(fragment)
            .alias("record"),
            (is_continuation | fragment.endswith("\n")).alias("is_cut"),
        )

    complete_df = (
        explode_fragments(chunks)
        .filter(~F.col("is_cut"))
        .select("uri", "row_no", "record")
    )
    partial_df = explode_fragments(chunks.filter("inside OR ends_inside")).filter(
        "is_cut"
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("block", "chunk", "record"))
    )
    reassembled_df = partial_df.groupBy("uri", "row_no").agg(
        F.array_join(sorted_fragments.record, "")
    )

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_replace(field, rf"\A{_QUOTED_PATTERN}", "$1"),
            F.lit('""'),
            F.lit('"'),
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    comma_terminated = F.concat(F.rtrim("record", F.lit("\r")), F.lit(","))
    fields = F.transform(
        F.regexp_extract_all(comma_terminated, F.lit(rf"\G({_FIELD_PATTERN}),")),
        unquote,
    )
    error_message = F.format_string(
        "a quote in row %d of %s is never closed", "row_no", "uri"
    )
    validated_fields = F.when(
        F.col("record").endswith("\n"), F.raise_error(error_message)
    ).otherwise(fields)
    return complete_df.union(reassembled_df).select(
        "uri", "row_no", validated_fields.alias("fields")
    )


def read_csv(
    spark: SparkSession,
    path: str,
    headers: Sequence[str],
    required: Sequence[str],
    **options,
) -> CsvReadResult:
    """Read UTF-8 CSV files into `uri`, a 1-based `row_no` and a string column for each of `headers`.

    Missing columns and empty strings become null, other values are preserved, and blank lines are
    ignored. Files missing any `required` header are skipped. An unterminated quote fails the job.
    `options` are the generic file source options for selecting files.
    """
    chunks = materialize(
        _group_lines_into_chunks(spark.read.options(**options).text(path, lineSep="\n"))
    )
    chunks = chunks.join(
        broadcast_if_small(materialize(_compute_chunk_boundaries(chunks))), _CHUNK_KEY
    )
    header_rows = _parse_records(chunks.filter("row_no = 0")).filter("row_no = 0")
    header_positions = [
        (F.array_position("fields", header) - 1).cast("int") for header in headers
    ]
    missing_headers = F.array_except(F.lit(list(required)), "fields").alias(
        "missing_headers"
    )
    files = materialize(
        header_rows.select(
            "uri", F.array(*header_positions).alias("places"), missing_headers
        )
    )
    has_required_headers = F.size("missing_headers") == 0
    value_cols = [
        null_if_empty(F.get("fields", F.col("places")[index])).alias(header)
        for index, header in enumerate(headers)
    ]
    valid_files = broadcast_if_small(
        files.filter(has_required_headers).select("uri", "places")
    )
    rows = _parse_records(chunks).filter("row_no > 0").join(valid_files, "uri")
    return CsvReadResult(
        rows.select("uri", "row_no", *value_cols),
        files.filter(~has_required_headers).drop("places"),
    )


def read_csv_strict(
    spark: SparkSession, path: str, headers: Sequence[str], **options
) -> DataFrame:
    """Read the `headers` columns as strings, raising `ValueError` if any file is missing one."""
    result = read_csv(spark, path, headers, headers, **options)
    if invalid_file := result.skipped.first():
        raise ValueError(
            f"{invalid_file['uri']} lacks the columns {invalid_file['missing_headers']}"
        )
    return result.rows.select(*headers)
