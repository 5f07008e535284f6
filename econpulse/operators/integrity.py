"""Database-style constraint checks that return their violations as DataFrames."""

from collections.abc import Collection, Sequence
from datetime import UTC, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from econpulse.functions import ColumnOrName
from econpulse.functions.text import caseless_key
from econpulse.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    prefilter_keys_by_batch,
)
from econpulse.operators.relational import count_rows_by_key
from econpulse.schemas import NOW, Field, TableSpec

REQUIRED = "required"
LENGTH = "length"
RANGE = "range"
ALLOWED_VALUE = "allowed_value"
COLUMN_RULES = (REQUIRED, LENGTH, RANGE, ALLOWED_VALUE)


def normalized_key_columns(spec: TableSpec, key: Sequence[str]) -> list[Column]:
    """Return the columns of a unique key, normalizing the case-insensitive ones for comparison."""
    return [
        caseless_key(name).alias(name) if spec.field(name).caseless else F.col(name)
        for name in key
    ]


def check_unique(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Return duplicate key values with their `row_count`. Nulls compare as equal."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def find_key_conflicts(
    incoming_df: DataFrame, stored_df: DataFrame, spec: TableSpec, key: Sequence[str]
) -> DataFrame:
    """Return incoming unique key values that are already stored or duplicated within the batch."""
    incoming_count = F.col("incoming_rows")
    stored_count = F.col("stored_rows")
    incoming_df, stored_df = (
        df.select(normalized_key_columns(spec, key)) for df in (incoming_df, stored_df)
    )
    counts = count_rows_by_key(
        incoming_df, prefilter_keys_by_batch(stored_df, incoming_df, key), key
    )
    return counts.filter(
        (incoming_count > 0) & (incoming_count + stored_count > 1)
    ).select(*key)


def check_references(
    child: DataFrame, parent: DataFrame, child_key: str, parent_key: str
) -> DataFrame:
    """Return orphaned child rows, whose non-null foreign key has no matching parent.

    A large parent table is joined with only the distinct child keys, to avoid shuffling full rows.
    """
    child = child.filter(F.isnotnull(child_key))
    parent_keys = parent.select(F.col(parent_key).alias(child_key))
    if is_broadcastable(parent_keys):
        return child.join(parent_keys, child_key, "left_anti").select(child.columns)
    orphan_keys = (
        child.select(child_key).distinct().join(parent_keys, child_key, "left_anti")
    )
    return child.join(broadcast_if_small(orphan_keys), child_key, "left_semi").select(
        child.columns
    )


def violation_conditions(field: Field) -> dict[str, Column]:
    """Map each of a field's rules to its violation condition. Nulls only violate `REQUIRED`."""
    value, conditions = F.col(field.name), {}
    if field.required:
        conditions[REQUIRED] = value.isNull()
    if field.max_length is not None:
        conditions[LENGTH] = F.length(value) > field.max_length
    if field.between is not None:
        conditions[RANGE] = ~value.between(*field.between)
    if field.one_of is not None:
        conditions[ALLOWED_VALUE] = ~value.isin(*field.one_of)
    return conditions


def violated_rules(fields: Sequence[Field]) -> Column:
    """Return an array of the rules a row violates in `fields`, each as "<rule> <column>"."""
    conditions = [
        (f"{rule} {field.name}", condition)
        for field in fields
        for rule, condition in violation_conditions(field).items()
    ]
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions])
    )


def check_columns(
    df: DataFrame, spec: TableSpec, rules: Collection[str] = COLUMN_RULES
) -> DataFrame:
    """Return one row per (row, column, rule) violation, for the `spec` columns present in `df`."""
    present_cols = set(df.columns)
    conditions = {
        (field.name, rule): condition
        for field in spec.fields
        if field.name in present_cols
        for rule, condition in violation_conditions(field).items()
        if rule in rules
    }
    violations = [
        F.when(condition, F.lit(list(key))) for key, condition in conditions.items()
    ]
    return (
        df.filter(reduce(or_, conditions.values()))
        .select(
            spec.id_col,
            F.explode(F.array_compact(F.array(*violations))).alias("finding"),
        )
        .select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.id_col).alias("row_id"),
            F.col("finding")[0].alias("column_name"),
            F.col("finding")[1].alias("rule_name"),
        )
    )


def apply_defaults(
    df: DataFrame, spec: TableSpec, now: datetime | None = None
) -> DataFrame:
    """Add columns missing from `df`, set to their default or null. Existing nulls are preserved."""
    now = (now or datetime.now(UTC)).astimezone(UTC)

    def default_value(field: Field) -> Column:
        now_value = now.date() if field.type == "date" else now
        return F.lit(now_value if field.default is NOW else field.default).cast(
            field.type
        )

    missing_fields = [
        field for field in spec.fields[1:] if field.name not in df.columns
    ]
    return df.withColumns(
        {field.name: default_value(field) for field in missing_fields}
    )
