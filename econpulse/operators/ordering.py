"""Row numbering, top-N and pagination without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from econpulse.functions import ColumnOrName, as_column
from econpulse.session import materialize
from econpulse.settings import PAGE_SIZE

# Pages that end beyond this row use a distributed sort instead of a top-k.
DEEPEST_TOP_K = 10_000


def assign_ids(
    df: DataFrame, order_by: Sequence[ColumnOrName], id_col: str, start: int = 1
) -> DataFrame:
    """Number the rows consecutively from `start` in the given order, as a new first column."""
    return assign_ids_and_count(df, order_by, id_col, start)[0]


def assign_ids_and_count(
    df: DataFrame, order_by: Sequence[ColumnOrName], id_col: str, start: int = 1
) -> tuple[DataFrame, int]:
    """Return the rows numbered as in `assign_ids`, along with the row count.

    The rows are range-sorted and materialized, so the IDs survive executor loss. Partition sizes
    are then collected, and each ID is `start` plus the row's index within its partition plus the
    sizes of all preceding partitions. Ties are broken by source partition, so that even large
    numbers of exact duplicates do not end up in one task.
    """
    sorted_df = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order_by, "_origin")
        .select(
            *df.columns,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_slot"),
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_slot"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_part"] + 1 if partition_stats else 1)
    row_count = 0
    for partition_id, min_monotonic_id, partition_size in partition_stats:
        offsets[partition_id] = start + row_count - min_monotonic_id
        row_count += partition_size
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        F.col("_part")
    ]
    return (
        sorted_df.select((F.col("_slot") + offset).alias(id_col), *df.columns),
        row_count,
    )


def top_n(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the first `n` rows in the given order, with a 1-based `position`.

    Each task keeps only its local top `n`, and the window runs over just the final `n` rows.
    """
    position = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based `position`.

    Spark also applies the limit before the shuffle, so a large group shuffles only `n` rows from
    each input partition.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("position", position)
        .filter(F.col("position") <= n)
        .withColumn("position", F.col("position").cast("bigint"))
    )


def page_number(position: ColumnOrName, size: int = PAGE_SIZE) -> Column:
    """Return the page containing a position. Given a row count, this is the page count (min 1)."""
    return F.greatest(F.ceil(as_column(position) / size), F.lit(1))


def paginate(
    df: DataFrame, order_by: Sequence[ColumnOrName], page: int, size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page (1-based), with `position`, `total_rows` and `total_pages` columns."""
    if page < 1 or size < 1:
        raise ValueError(f"page and size must be at least 1, not {page} and {size}")
    last_position = page * size
    if last_position <= DEEPEST_TOP_K:
        numbered_df = top_n(df, order_by, last_position)
    else:
        numbered_df = assign_ids(df, order_by, "position")
    return (
        numbered_df.filter(
            F.col("position").between(last_position - size + 1, last_position)
        )
        .withColumn("total_rows", df.agg(F.count("*")).scalar())
        .withColumn("total_pages", page_number("total_rows", size))
    )
