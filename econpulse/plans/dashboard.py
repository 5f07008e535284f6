"""Dashboard queries for indicators, sentiment and the news feed, filtered by period and region."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from econpulse.functions.numbers import parse_id
from econpulse.functions.sentiment import feed_labels
from econpulse.operators.ordering import assign_ids, page_number, paginate
from econpulse.operators.relational import RegionFilter, drop_incomplete, filter_period
from econpulse.operators.timeseries import unpivot_series
from econpulse.plans.views import (
    VALUE_COLUMNS,
    monthly_sentiment,
    build_monthly_wide,
    filter_observations_by_region,
)
from econpulse.schemas import MACRO, NEWS
from econpulse.settings import DASHBOARD_PERIOD, PAGE_SIZE, Period
from econpulse.sources.tables import Tables


def newest_first() -> list[Column]:
    """Return the feed's sort order. `article_id` breaks ties so that pages never overlap."""
    return [F.desc("news_date"), F.asc("article_id")]


def resolve_regions(tables: Tables, regions: RegionFilter) -> RegionFilter:
    """Return the given region filter, defaulting to all countries."""
    if regions is not None:
        return regions
    return tables.regions.filter(F.col("region_type") == "country")


def get_news_feed(
    tables: Tables, period: Period = DASHBOARD_PERIOD, regions: RegionFilter = None
) -> DataFrame:
    """Return stored articles filtered by period and region."""
    news = tables.read_table(NEWS, years=period.years)
    return filter_period(news, "news_date", period, resolve_regions(tables, regions))


def get_monthly_wide_rows(
    tables: Tables, period: Period, regions: RegionFilter
) -> DataFrame:
    """Return the monthly wide view filtered by period and region.

    Later observations and other regions' series cannot affect the result, so they are filtered out
    early. Earlier observations are kept to compute the first month's change, and news is read in
    full months.
    """
    selected_regions = resolve_regions(tables, regions)
    agencies = tables.agencies
    news_date_filter = F.col("news_date").between(
        period.start, F.last_day(F.lit(period.end))
    )
    news = tables.read_table(NEWS, years=period.years).filter(news_date_filter)
    macro = tables.read_table(MACRO, years=range(period.years.stop))
    macro = filter_observations_by_region(
        macro.filter(F.col("month_date") <= period.end), agencies, selected_regions
    )
    wide_df = build_monthly_wide(
        news, macro, agencies, tables.regions, tables.indicators
    )
    return wide_df.filter(period.covers("month_date"))


def add_monthly_position(monthly_df: DataFrame) -> DataFrame:
    """Add a 1-based `position` column, ordered by month and region.

    The unpartitioned window is safe because there is at most one row per month and region.
    """
    window = Window.orderBy("month_date", "region_name", "region_id")
    return monthly_df.select(
        F.row_number().over(window).cast("bigint").alias("position"), "*"
    )


def unpivot_indicator_series(
    wide_df: DataFrame, fields: Sequence[str] = tuple(VALUE_COLUMNS.values())
) -> DataFrame:
    """Unpivot a wide view to one chart point per field, month and region, dropping null values."""
    id_cols = ["month_date", "region_id", "region_name"]
    points = unpivot_series(wide_df, id_cols, fields, "field", "point_value")
    return drop_incomplete(points, ["point_value"]).select(
        "field", *id_cols, "point_value"
    )


def compute_sentiment_trend(feed: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute mean sentiment per month and region.

    Only articles in `feed` are included, so the first and last months may be partial.
    """
    return (
        monthly_sentiment(feed)
        .join(regions, "region_id", "left")
        .select(
            "month_date",
            "region_id",
            "region_name",
            F.col("avg_monthly_sentiment").alias("sentiment_score"),
        )
    )


def select_articles(feed: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up feed articles by the IDs in `request_text`.

    IDs must contain only digits. The lookup is restricted to `feed`, so a link cannot expose an
    article that the user is not authorized to see. Invalid or unmatched requests return no rows.
    """
    parsed_ids = requests.select(
        "request_text", parse_id("request_text").alias("article_id")
    )
    valid_ids = drop_incomplete(parsed_ids, ["article_id"]).distinct()
    return valid_ids.join(feed, "article_id").select("request_text", *feed.columns)


def dashboard_monthly(
    spark: SparkSession,
    folder: str,
    period: Period = DASHBOARD_PERIOD,
    regions: RegionFilter = None,
) -> DataFrame:
    """Return the filtered wide view with a `position` ordered by month and region name."""
    return add_monthly_position(
        get_monthly_wide_rows(Tables(spark, folder), period, regions)
    )


def dashboard_indicator_series(
    spark: SparkSession,
    folder: str,
    period: Period = DASHBOARD_PERIOD,
    regions: RegionFilter = None,
) -> DataFrame:
    """Return data points for the four indicator charts, filtered by period and region."""
    return unpivot_indicator_series(
        get_monthly_wide_rows(Tables(spark, folder), period, regions)
    )


def dashboard_sentiment_trend(
    spark: SparkSession,
    folder: str,
    period: Period = DASHBOARD_PERIOD,
    regions: RegionFilter = None,
) -> DataFrame:
    """Return data points for the sentiment chart, filtered by period and region."""
    tables = Tables(spark, folder)
    return compute_sentiment_trend(
        get_news_feed(tables, period, regions), tables.regions
    )


def news_feed(
    spark: SparkSession,
    folder: str,
    period: Period = DASHBOARD_PERIOD,
    regions: RegionFilter = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return articles for a period and regions, with `position` and `page` numbered newest first."""
    feed = get_news_feed(Tables(spark, folder), period, regions)
    return assign_ids(feed, newest_first(), "position").select(
        "position", page_number("position", page_size).alias("page"), *NEWS.columns
    )


def news_feed_page(
    spark: SparkSession,
    folder: str,
    period: Period = DASHBOARD_PERIOD,
    regions: RegionFilter = None,
    page: int = 3,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of the feed formatted for display, with total row and page counts."""
    feed = get_news_feed(Tables(spark, folder), period, regions)
    labels = feed_labels(
        "news_date", "source_name", "sentiment_label", "sentiment_score"
    )
    return (
        paginate(feed, newest_first(), page, page_size)
        .withColumn("labels", labels)
        .select(
            "position",
            "article_id",
            "labels.date_label",
            "title",
            "labels.source_label",
            "labels.sentiment_text",
            "total_rows",
            "total_pages",
        )
    )
