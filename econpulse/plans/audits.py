"""Data quality checks to run after a fetch or load: coverage, sample rows and integrity rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from econpulse.operators.integrity import (
    check_columns,
    check_references,
    check_unique,
    normalized_key_columns,
)
from econpulse.operators.ordering import top_n
from econpulse.operators.relational import drop_incomplete, filter_period, union_all
from econpulse.plans.views import enrich_observations
from econpulse.schemas import (
    ASSETS,
    FETCHED_SERIES_KEY,
    GRANT_KEY,
    GRANTS,
    MACRO,
    NEWS,
    OBSERVATION_KEY,
    READINGS,
    REGIONS,
    SCORES,
    STORED_SERIES_KEY,
    USERS,
    VALUATION_KEY,
    WAREHOUSE_TABLES,
    TableSpec,
)
from econpulse.settings import ROLE_NAMES, STUDY_PERIOD, Period
from econpulse.sources.tables import Tables

# Unique keys to check, indexed by the name used in the report.
AUDITED_KEYS = {
    "observation": (READINGS, (*FETCHED_SERIES_KEY, "obs_date")),
    "score": (SCORES, ("article_id",)),
    "monthly_value": (MACRO, OBSERVATION_KEY),
    "valuation": (ASSETS, VALUATION_KEY),
    "username": (USERS, ("username",)),
    "email": (USERS, ("email",)),
    "grant": (GRANTS, GRANT_KEY),
}

# Columns populated from external sources, which therefore need constraint validation.
AUDITED_COLUMNS = {
    SCORES: ("news_date", "title", "sentiment_score", "sentiment_label"),
    NEWS: (
        "title",
        "source_name",
        "sentiment_score",
        "sentiment_label",
        "lake_pointer_url",
    ),
    REGIONS: ("region_code", "region_name", "region_type"),
    ASSETS: ("asset_name", "asset_class", "currency_code", "notes"),
    USERS: ("username", "email"),
}


def coverage_aggregates(date_col: str) -> list[Column]:
    return [
        F.count("*").alias("total_rows"),
        F.min(date_col).alias("earliest"),
        F.max(date_col).alias("latest"),
    ]


def macro_coverage(
    spark: SparkSession, folder: str, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Report row count and date range per agency, or per series with `["indicator_id"]`."""
    tables = Tables(spark, folder)
    return (
        tables.macro.groupBy("agency_id", *extra_keys)
        .agg(*coverage_aggregates("month_date"))
        .join(tables.agencies, "agency_id")
        .select("agency_code", *extra_keys, "total_rows", "earliest", "latest")
    )


def news_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report article count and date range per source and region, including null groups."""
    news = Tables(spark, folder).news
    return news.groupBy("source_name", "region_id").agg(
        *coverage_aggregates("news_date")
    )


def fetched_series_coverage(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Report row count, distinct dates, missing values and date range per fetched series."""
    return (
        filter_period(Tables(spark, folder).readings, "obs_date", period)
        .groupBy(*FETCHED_SERIES_KEY)
        .agg(
            *coverage_aggregates("obs_date"),
            # Avoids `count_distinct`'s shuffle of every date; the period bounds the set size.
            F.size(F.collect_set("obs_date")).cast("bigint").alias("distinct_dates"),
            F.count_if(F.isnull("obs_value")).alias("missing_values"),
        )
        .select(
            *FETCHED_SERIES_KEY,
            "total_rows",
            "distinct_dates",
            "missing_values",
            "earliest",
            "latest",
        )
    )


def revision_history(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Report the count and size of revisions between the first and last fetch, per series.

    The insert-only load can miss these revisions, so they show where a merge is worthwhile.
    """
    readings = filter_period(Tables(spark, folder).readings, "obs_date", period)
    fetch_ts = F.unix_micros("fetched_at")
    last, first = (
        F.max(F.struct(order, "obs_value"))["obs_value"]
        for order in (fetch_ts, -fetch_ts)
    )
    return (
        drop_incomplete(readings, ["obs_value"])
        .groupBy(*FETCHED_SERIES_KEY, "obs_date")
        .agg(F.when(last != first, last - first).alias("revision"))
        .groupBy(*FETCHED_SERIES_KEY)
        .agg(
            F.count("*").alias("valued_dates"),
            F.count("revision").alias("revised_dates"),
            F.avg("revision").alias("mean_revision"),
            F.max(F.abs("revision")).alias("largest_revision"),
        )
    )


def _get_earliest_series(tables: Tables, limit: int) -> DataFrame:
    """Return the first `limit` series by id and by date, among known agencies and indicators.

    These series are guaranteed to contain the first `limit` rows in either sort order.
    """
    series_starts = tables.macro.groupBy(*STORED_SERIES_KEY).agg(
        F.min("record_id").alias("lowest_id"),
        F.min("month_date").alias("earliest"),
        F.min_by("record_id", "month_date").alias("earliest_id"),
    )
    enriched = enrich_observations(series_starts, tables.agencies, tables.indicators)
    sort_orders = (["lowest_id"], ["earliest", "indicator_code", "earliest_id"])
    earliest_series = union_all(
        enriched.orderBy(order).limit(limit) for order in sort_orders
    )
    return earliest_series.select(*STORED_SERIES_KEY, *FETCHED_SERIES_KEY).distinct()


def first_rows_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first three rows by id and five by date of each fact table, for spot checks."""
    tables = Tables(spark, folder)
    output_cols = ("row_id", "row_date", "subject", "detail", "row_value")
    macro = (
        tables.macro.join(
            F.broadcast(_get_earliest_series(tables, 5)), list(STORED_SERIES_KEY)
        )
        .select(
            "record_id",
            "month_date",
            "indicator_code",
            "agency_code",
            "indicator_value",
        )
        .toDF(*output_cols)
    )
    news = tables.news.select(
        "article_id", "news_date", "title", "sentiment_label", "sentiment_score"
    ).toDF(*output_cols)
    samples = {
        "macro_by_id": top_n(macro, ["row_id"], 3),
        "macro_by_date": top_n(macro, ["row_date", "subject", "row_id"], 5),
        "news_by_id": top_n(news, ["row_id"], 3),
        "news_by_date": top_n(news, ["row_date", "row_id"], 5),
    }
    return union_all(
        df.select(F.lit(name).alias("listing"), "*") for name, df in samples.items()
    )


def unique_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate keys in stored and incoming data, with key values joined by `|`."""
    tables = Tables(spark, folder)

    def find_duplicates(name: str, spec: TableSpec, key: Sequence[str]) -> DataFrame:
        parts = [F.coalesce(F.col(column).cast("string"), F.lit("")) for column in key]
        return check_unique(
            tables.read_table(spec), normalized_key_columns(spec, key)
        ).select(
            F.lit(name).alias("key_name"),
            F.concat_ws("|", *parts).alias("key_value"),
            "row_count",
        )

    return union_all(
        find_duplicates(name, spec, key) for name, (spec, key) in AUDITED_KEYS.items()
    )


def reference_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Report warehouse rows with an orphaned foreign key or an unknown role."""
    tables = Tables(spark, folder)

    def format_violations(
        orphans: DataFrame, spec: TableSpec, column: str
    ) -> DataFrame:
        return orphans.select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.id_col).alias("row_id"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("missing_value"),
        )

    def find_orphans(spec: TableSpec, column: str, parent: TableSpec) -> DataFrame:
        children = tables.read_table(spec)
        parents = tables.read_table(parent)
        return format_violations(
            check_references(children, parents, column, parent.id_col), spec, column
        )

    fk_violations = [
        find_orphans(spec, field.name, field.parent)
        for spec in WAREHOUSE_TABLES
        for field in spec.fields
        if field.parent
    ]
    unknown_roles = tables.grants.filter(~F.col("role_name").isin(*ROLE_NAMES))
    return union_all(
        [*fk_violations, format_violations(unknown_roles, GRANTS, "role_name")]
    )


def column_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Report stored or incoming values that are missing, too long, out of range or not allowed."""
    tables = Tables(spark, folder)
    return union_all(
        check_columns(tables.read_table(spec, [spec.id_col, *columns]), spec)
        for spec, columns in AUDITED_COLUMNS.items()
    )
