"""Reports that run each operator with production settings on a folder of tables.

The folder contains `documents`, `benchmark`, `labels`, `pages` and `conversations` as
`<name>.parquet`. Each report has one row per input and replaces long outputs with digests.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from econpulse.llm.chat import ChatTemplate, format_conversations, extract_loss_texts
from econpulse.llm.columns import flatten_struct
from econpulse.llm.decontamination import find_contamination
from econpulse.llm.html_extraction import extract_main_text
from econpulse.llm.licenses import scan_licenses
from econpulse.llm.line_dedup import remove_common_lines
from econpulse.llm.mixing import MixtureConfig, allocate_documents
from econpulse.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from econpulse.llm.quality_classifier import (
    fit_quality_model,
    build_quality_examples,
    predict_quality,
)
from econpulse.llm.repetition import apply_quality_rules
from econpulse.llm.token_files import read_tokens, resolve_tokenizer_path, write_tokens
from econpulse.session import make_work_dir_path

log = logging.getLogger(__name__)

SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.85)
MIXTURE = MixtureConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)
QUALITY_THRESHOLD = 0.3
NUM_FOLDS = 5
TOKENIZER_FILENAME = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _sha256(text: Column | str) -> Column:
    return F.sha2(text, 256)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's declared licenses, their category and the supporting sentences."""
    return scan_licenses(_read_texts(spark, folder)).drop("text")


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality rules."""
    metrics_df = apply_quality_rules(_read_texts(spark, folder)).drop("text")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return metrics_df.select(*leading_cols, *metrics_df.drop(*leading_cols).columns)


def conversation_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output."""
    formatted = F.col("formatted")
    parsed_df = format_conversations(turns, template).withColumns(
        {
            "turns": template.parse(formatted),
            "loss": F.array_join(
                extract_loss_texts(formatted, F.col("loss_spans"), template), ""
            ),
        }
    )
    turn_texts = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _sha256(F.array_join(turn_texts, "")).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        _sha256("loss").alias("loss_sha256"),
        F.length(formatted).cast("long").alias("formatted_chars"),
        "n_escaped",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality with a model trained on positive labels outside the held-out fold.

    A document with a null id belongs to no fold, so it is never held out.
    """
    held_out = (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)
    positives_df = read_table(spark, folder, "labels").filter(
        (F.col("quality") == 1) & ~held_out
    )
    examples_df = build_quality_examples(_read_texts(spark, folder), positives_df)
    prediction = predict_quality(
        F.col("features"), fit_quality_model(examples_df), QUALITY_THRESHOLD
    )
    scored_df = flatten_struct(examples_df, prediction)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def common_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines found in ten or more documents; report line counts and a digest of the rest."""
    cleaned_df = remove_common_lines(
        _read_texts(spark, folder), min_docs=10, min_chars=1
    )
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words each document contributes to the training mix, and its source's target."""
    allocated_df = allocate_documents(read_table(spark, folder, "documents"), MIXTURE)
    return allocated_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, with its length in code points."""
    pages_df = extract_main_text(read_table(spark, folder, "pages"))
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def encode_corpus(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to `path`, then read back each document's token offset and checksum.

    `path` defaults to a new folder under the session's shared work directory.
    """
    path = path or make_work_dir_path(docs.sparkSession, "tokens")
    write_tokens(
        docs,
        path,
        resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir),
        EOS_TOKEN_ID,
    )
    log.info("token files are in %s", path)
    tokens_df = read_tokens(docs.sparkSession, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def token_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export all documents as token files and report each one's token offset and checksum."""
    return encode_corpus(_read_texts(spark, folder))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a digest of the matched item ids."""
    overlap_df = find_contamination(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate group and whether deduplication keeps it."""
    return find_near_duplicates(_read_texts(spark, folder), SIMILARITY)
