"""Build a data dictionary by profiling warehouse tables. Stored text values are never exposed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from econpulse.operators.relational import union_all
from econpulse.schemas import DATA_TABLES, GRANTS, ROLES, Field, TableSpec
from econpulse.session import materialize, make_work_dir_path
from econpulse.sources.tables import Tables

_SECONDS_PER_DAY = 86_400


def _profile_column(spec: TableSpec, field: Field) -> Column:
    """Build a struct of metadata and aggregate statistics for one column."""
    value = F.col(field.name)
    length = F.lit(None)
    numeric_value = F.lit(None)
    date_value = F.lit(None)
    if field.type == "string":
        length = F.length(value)
    elif field.type == "date":
        date_value = value
    elif field.type == "timestamp":
        date_value = F.date_from_unix_date(
            F.floor(F.unix_seconds(value) / _SECONDS_PER_DAY).cast("int")
        )
    elif field.type != "boolean":
        numeric_value = value
    parent_table = ROLES if field is GRANTS.field("role_name") else field.parent
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.lit(field.type).alias("data_type"),
        F.lit(field.name == spec.id_col).alias("is_primary_key"),
        F.lit(parent_table and parent_table.name).cast("string").alias("parent_table"),
        F.count("*").alias("row_count"),
        (F.count("*") - F.count(value)).alias("null_count"),
        F.count_distinct(value).alias("distinct_count"),
        F.max(length.cast("bigint")).alias("max_length"),
        F.min(numeric_value.cast("double")).alias("min_number"),
        F.max(numeric_value.cast("double")).alias("max_number"),
        F.min(date_value.cast("date")).alias("first_date"),
        F.max(date_value.cast("date")).alias("last_date"),
    )


def describe_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Profile a table in a single scan, returning one row with `table_name` and a `columns` array."""
    column_profiles = F.array(*[_profile_column(spec, field) for field in spec.fields])
    return df.agg(
        F.lit(spec.name).alias("table_name"), column_profiles.alias("columns")
    )


def data_dictionary_refresh(
    spark: SparkSession, folder: str, path: str | None = None
) -> DataFrame:
    """Return each column's type, key metadata, null count, distinct count and value range.

    Also write the profiles to `path` as a single JSON document with a `tables` array. The
    directory must not already exist.
    """
    tables = Tables(spark, folder)
    table_profiles = materialize(
        union_all(describe_table(tables.read_table(spec), spec) for spec in DATA_TABLES)
    )
    document = table_profiles.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("tables")
    )
    document.write.json(path or make_work_dir_path(spark, "data-dictionary"))
    return table_profiles.select("table_name", F.inline("columns"))
