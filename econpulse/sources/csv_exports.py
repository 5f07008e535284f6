"""CSV exports, the score cache and its checkpoint files."""

import logging
import uuid
from collections.abc import Sequence
from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from econpulse.functions import ColumnOrName
from econpulse.schemas import SCORES
from econpulse.session import materialize
from econpulse.sources import folders
from econpulse.sources.csv_records import read_csv_strict
from econpulse.sources.tables import replace_nan_with_null

log = logging.getLogger(__name__)

# These options round-trip all strings, except that empty strings become null. Quotes are escaped
# by doubling (RFC 4180). The default `charToEscapeQuoteEscaping` would drop NUL characters.
CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "header": "true",
    "quoteAll": "true",
    "multiLine": "true",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Header of the score cache and its checkpoint files, in `SCORES` column order.
CACHE_HEADER = ("article_id", "Date", "Title", "Sentiment_Score", "Label")
CHECKPOINT_PATTERN = "batch_*.csv"

_PARTS, _COMPLETE = "part-*.csv", "_SUCCESS"


def _swap_in_staged_files(spark: SparkSession, staging_path: str, path: str) -> None:
    """Replace the export's files with the staged ones, moving the old files to `_previous`.

    `_SUCCESS` is moved out first and moved in last, so it only exists while the export is complete.
    """
    backup_path = f"{path}/_previous/{uuid.uuid4().hex}"
    for source, target, patterns in (
        (path, backup_path, (_COMPLETE, _PARTS)),
        (staging_path, path, (_PARTS, _COMPLETE)),
    ):
        for pattern in patterns:
            for name in folders.names(spark, f"{source}/{pattern}"):
                folders.rename_atomically(spark, f"{source}/{name}", f"{target}/{name}")


def export_csv(
    df: DataFrame, path: str, order_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Overwrite the CSV export in the directory `path` and read it back.

    Any CSV reader pointed at `path` sees only the new rows. Old files stay in place until all new
    ones are written, then move to `_previous`; nothing is deleted. Raises `FileExistsError` if the
    directory contains unrelated files. Reading the files in name order follows `order_by`.
    """
    spark = df.sparkSession
    visible_files = folders.names(spark, f"{path}/[^_.]*")
    if unexpected_files := [
        name for name in visible_files if not fnmatch(name, _PARTS)
    ]:
        raise FileExistsError(f"{path} is no export: it holds {unexpected_files[0]}")
    if order_by:
        with_partition_id = df.withColumn("_origin", F.spark_partition_id())
        df = with_partition_id.orderBy(*order_by, "_origin").drop("_origin")
    staging_path = f"{path}/_staging/{uuid.uuid4().hex}"
    df.write.save(staging_path, "csv", **CSV_OPTIONS)
    _swap_in_staged_files(spark, staging_path, path)
    # Each file was written by a single task, so it is small enough to read without splitting.
    return spark.read.load(path, "csv", df.schema, **CSV_OPTIONS)


def _cast_to_scores_schema(cache_df: DataFrame) -> DataFrame:
    typed_cols = [
        F.col(name).try_cast(field.type)
        for name, field in zip(CACHE_HEADER, SCORES.fields)
    ]
    return replace_nan_with_null(
        cache_df.select(typed_cols).toDF(*SCORES.columns), SCORES
    )


def write_scores(scores: DataFrame, path: str) -> DataFrame:
    """Overwrite the score cache, sorted by date with nulls last, and read it back."""
    cache_df = scores.select(SCORES.columns).toDF(*CACHE_HEADER)
    return _cast_to_scores_schema(
        export_csv(cache_df, path, [F.asc_nulls_last("Date"), "article_id"])
    )


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read a score cache from `write_scores`, or any CSV file or directory in the same format.

    Large files are split across tasks.
    """
    if folders.exists(spark, f"{path}/_staging") and not folders.exists(
        spark, f"{path}/{_COMPLETE}"
    ):
        raise OSError(f"the export to {path} has not finished; write it again")
    return _cast_to_scores_schema(read_csv_strict(spark, path, CACHE_HEADER))


def merge_score_checkpoints(
    spark: SparkSession, checkpoint_folder: str, cache_path: str
) -> DataFrame:
    """Merge a scoring run's `batch_*.csv` files into the cache without deduplicating."""
    if not folders.names(spark, f"{checkpoint_folder}/{CHECKPOINT_PATTERN}"):
        raise FileNotFoundError(
            f"no {CHECKPOINT_PATTERN} in {checkpoint_folder}; score news first"
        )
    checkpoints_df = read_csv_strict(
        spark, checkpoint_folder, CACHE_HEADER, pathGlobFilter=CHECKPOINT_PATTERN
    )
    cache_df = write_scores(
        materialize(_cast_to_scores_schema(checkpoints_df)), cache_path
    )
    article_count, min_date, max_date = cache_df.agg(
        F.count("*"), F.min("news_date"), F.max("news_date")
    ).first()
    log.info(
        "score cache %s: %d articles from %s to %s",
        cache_path,
        article_count,
        min_date,
        max_date,
    )
    return cache_df
