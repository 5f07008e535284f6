"""Pipeline that turns raw documents into the token files of a training data mix.

Each stage consumes the previous stage's output. All but the last return rows of `documents`;
the last writes the token files and returns each document's offset in them.
"""

from pyspark.sql import DataFrame, SparkSession

from econpulse.llm import reports
from econpulse.llm.decontamination import drop_contaminated
from econpulse.llm.mixing import mix_sources
from econpulse.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from econpulse.llm.repetition import drop_low_quality
from econpulse.session import make_work_dir_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap too much with the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, reports.read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Repeated documents keep their ID."""
    return mix_sources(docs, reports.MIXTURE)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files, and read back each row's `start`, `n_tokens` and checksum."""
    return reports.encode_corpus(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, writing each output to the shared work dir."""
    output_dir = make_work_dir_path(spark, "corpus")
    docs = reports.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
