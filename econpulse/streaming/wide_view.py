"""Incrementally maintain the wide monthly table from the observation and article streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from econpulse.schemas import MACRO, NEWS
from econpulse.sources.tables import Tables
from econpulse.streaming.job import StreamJob
from econpulse.warehouse.store import Warehouse
from econpulse.warehouse.wide_table import WideTable


def build_wide_view_job(
    macro: DataFrame, news: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Build a job that appends both streams to the fact tables and updates affected wide rows.

    The streams are unioned into one query so that the wide table has a single writer.
    """
    wide_table = WideTable(warehouse)

    def apply_batch(batch: DataFrame, label: str) -> None:
        wide_table.apply(
            batch.filter("is_observation"),
            batch.filter(~F.col("is_observation")),
            label,
        )

    combined_stream = macro.withColumn("is_observation", F.lit(True)).unionByName(
        news.withColumn("is_observation", F.lit(False)), allowMissingColumns=True
    )
    return StreamJob(
        combined_stream,
        apply_batch,
        wide_table.read,
        f"{warehouse.folder}/streams/wide_view",
    )


def stream_wide_view(spark: SparkSession, folder: str) -> DataFrame:
    """Build the wide monthly view by streaming rows into initially empty fact tables."""
    tables = Tables(spark, folder)
    warehouse = Warehouse.copy_of(tables)
    for spec in (MACRO, NEWS):
        warehouse.stored(spec).create()
    job = build_wide_view_job(
        tables.stream_table(MACRO), tables.stream_table(NEWS), warehouse
    )
    return job.catch_up()
