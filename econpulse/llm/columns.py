"""Helpers for adding result columns to document DataFrames with arbitrary schemas."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from econpulse.llm.arrays import Texts, iter_text_slices


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def flatten_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` to `df` as a column, overwriting any column of the same name."""
    temp_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def document_key() -> Column:
    """Build a key from ID and text hash, to distinguish documents with null or duplicate IDs."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def join_as_struct(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join `df` to `lookup_df`, matching `join_key` against the lookup's `key` column.

    The other lookup columns are packed into one struct to avoid name collisions with `df`.
    Returns the joined DataFrame and the name of that struct column.
    """
    key_col = unique_column_name(df, "_key")
    struct_col = unique_column_name(df, "_fact")
    packed_df = lookup_df.select(
        F.col("key").alias(key_col),
        F.struct(*lookup_df.drop("key").columns).alias(struct_col),
    )
    return (
        df.withColumn(key_col, join_key).join(packed_df, key_col, how).drop(key_col),
        struct_col,
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def compute_text_metrics(
    metrics_fn: Callable[[Texts], Mapping], schema_ddl: str, column: str = "text"
) -> Column:
    """Compute a metrics struct with `metrics_fn`, which maps a text slice to one array per field.

    Only the text column is serialized to Python, and only the metrics are sent back.
    """
    spark_type = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(spark_type)

    def measure_texts(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for metrics in map(metrics_fn, iter_text_slices(texts)):
            arrays = [pa.array(metrics[field.name], field.type) for field in arrow_type]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on the result.
    return F.arrow_udf(measure_texts, spark_type).asNondeterministic()(
        F.col(column).cast("string")
    )
