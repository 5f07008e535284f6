"""Per-user dashboard queries: shared data filtered by each user's access grants."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from econpulse.operators.joins import broadcast_if_small
from econpulse.operators.ordering import paginate
from econpulse.operators.relational import first_per_key
from econpulse.plans.accounts import get_active_users, capabilities
from econpulse.plans.dashboard import (
    get_news_feed,
    add_monthly_position,
    get_monthly_wide_rows,
    newest_first,
    select_articles,
    compute_sentiment_trend,
)
from econpulse.plans.lake import attach_content_to_small_batch
from econpulse.plans.scopes import (
    ALL_REGIONS_CHOICE,
    UnscopedPolicy,
    get_user_assets,
    build_region_menus,
    select_regions,
    get_visible_regions,
)
from econpulse.plans.views import VALUE_COLUMNS
from econpulse.session import run_concurrently, materialize
from econpulse.settings import (
    DASHBOARD_PERIOD,
    DEFAULT_DASHBOARD_PERIOD,
    PAGE_SIZE,
    Period,
)
from econpulse.sources.tables import Tables

# Optional detail columns of a dashboard response, mapped to their Spark types.
_DETAIL_COLUMN_TYPES = {
    "sentiment": "double",
    **dict.fromkeys(VALUE_COLUMNS.values(), "double"),
    "raw_content": "string",
    "market_value": "decimal(18,2)",
}


@dataclass(frozen=True)
class DashboardRequest:
    """Dashboard request parameters for one user, identified by id or by entered username.

    `open_articles` holds article ids as the raw strings that appear in links.
    """

    user: int | str | None
    choice: str = ALL_REGIONS_CHOICE
    period: Period = DEFAULT_DASHBOARD_PERIOD
    page: int = 1
    page_size: int = PAGE_SIZE
    open_articles: Sequence[str] = ()
    unscoped: UnscopedPolicy = "all"


class UserDashboard:
    """The components of one user's dashboard, each computed lazily on first access.

    An unknown or inactive user gets empty results. Choosing an unauthorized region selects none.
    """

    def __init__(self, tables: Tables, request: DashboardRequest):
        self.tables, self.request = tables, request
        self.user_id = self._sign_in()
        user_filter = F.col("user_id") == F.lit(self.user_id)
        self._user = tables.users.filter(user_filter)
        self._grants = tables.grants.filter(user_filter)
        self._visible = get_visible_regions(
            self._user, self._grants, tables.regions, request.unscoped
        )

    @cached_property
    def capabilities(self) -> DataFrame:
        return capabilities(self._user, self._grants, self.tables.companies)

    @cached_property
    def menu(self) -> DataFrame:
        return build_region_menus(self._visible)

    @cached_property
    def region_ids(self) -> list[int]:
        """The selected region ids, collected for use as a scan filter. The list is small."""
        selected_regions = select_regions(self._visible, self.request.choice)
        return [
            region_id for (region_id,) in selected_regions.select("region_id").collect()
        ]

    @cached_property
    def months(self) -> DataFrame:
        """Rows of the monthly wide view, with `position` ordered by month and region name."""
        return add_monthly_position(
            get_monthly_wide_rows(self.tables, self.request.period, self.region_ids)
        )

    @cached_property
    def feed(self) -> DataFrame:
        return get_news_feed(self.tables, self.request.period, self.region_ids)

    @cached_property
    def sentiment(self) -> DataFrame:
        """The feed's monthly mean sentiment, with `position` ordered by month and region name."""
        return add_monthly_position(
            compute_sentiment_trend(self.feed, self.tables.regions)
        )

    @cached_property
    def page(self) -> DataFrame:
        """The requested page of the feed, newest first, with each article's raw content."""
        page = paginate(
            self.feed, newest_first(), self.request.page, self.request.page_size
        )
        return attach_content_to_small_batch(materialize(page), self.tables.raw_news)

    @cached_property
    def opened(self) -> DataFrame:
        """The feed articles listed in `open_articles`, with their raw content."""
        requested_ids = F.lit(list(self.request.open_articles)).cast("array<string>")
        requests = self.tables.spark.range(1).select(
            F.explode(requested_ids).alias("request_text")
        )
        articles = select_articles(self.feed, requests).drop("request_text").distinct()
        return attach_content_to_small_batch(
            materialize(articles), self.tables.raw_news
        )

    @cached_property
    def assets(self) -> DataFrame:
        """The user's assets with their `position`, newest first."""
        tables = self.tables
        return get_user_assets(
            self._user, self._grants, tables.assets, tables.regions, tables.companies
        )

    def sections(self) -> DataFrame:
        """Union the monthly, trend, news and asset sections; empty if there are no monthly rows."""
        months = materialize(self.months)
        row_count = F.count("*").over(Window.partitionBy())
        region_month_cols = ("region_id", "month_date", "region_name")
        monthly = months.withColumnRenamed("avg_monthly_sentiment", "sentiment")
        result = self._section("monthly", monthly, region_month_cols, row_count)
        if months.isEmpty():
            return result
        page, assets = run_concurrently(
            self.tables.spark, lambda: self.page, lambda: self.assets
        )
        for name, df, item_cols, total_rows in (
            ("trend", self.sentiment, region_month_cols, row_count),
            ("news", page, ("article_id", "news_date", "title"), F.col("total_rows")),
            (
                "asset",
                assets,
                ("asset_id", "as_of_date", "asset_name"),
                F.lit(assets.count()),
            ),
        ):
            df = df.withColumnRenamed("sentiment_score", "sentiment")
            result = result.union(self._section(name, df, item_cols, total_rows))
        return result

    def _sign_in(self) -> int | None:
        user, users = self.request.user, self.tables.users
        if isinstance(user, str):
            login_attempt = self.tables.spark.sql(
                "SELECT :name AS typed_name", {"name": user}
            )
            user_row = get_active_users(users, login_attempt).first()
        else:
            user_row = (
                get_active_users(users).filter(F.col("user_id") == F.lit(user)).first()
            )
        return user_row and user_row["user_id"]

    def _section(
        self, name: str, df: DataFrame, item_cols: Sequence[str], total_rows: Column
    ) -> DataFrame:
        available_cols = set(df.columns)
        return df.select(
            F.lit(self.user_id).cast("bigint").alias("user_id"),
            F.lit(name).alias("section"),
            "position",
            total_rows.cast("bigint").alias("section_rows"),
            *[
                F.col(col_name).alias(f"item_{suffix}")
                for col_name, suffix in zip(item_cols, ("id", "date", "name"))
            ],
            *[
                (F.col(col_name) if col_name in available_cols else F.lit(None))
                .cast(dtype)
                .alias(col_name)
                for col_name, dtype in _DETAIL_COLUMN_TYPES.items()
            ],
        )


def find_user_with_most_grants(tables: Tables) -> int | None:
    """Return the id of the active user with the most grants, breaking ties by lowest id."""
    grant_counts = tables.grants.groupBy("user_id").count()
    users_with_counts = get_active_users(tables.users).join(
        grant_counts, "user_id", "left"
    )
    user_row = users_with_counts.orderBy(F.desc_nulls_last("count"), "user_id").first()
    return user_row and user_row["user_id"]


def user_dashboard_request(
    spark: SparkSession, folder: str, request: DashboardRequest | None = None
) -> DataFrame:
    """Return one request's monthly indicators, sentiment, news page with content, and assets.

    Defaults to the second page for the user with the most grants.
    """
    tables = Tables(spark, folder)
    request = request or DashboardRequest(
        find_user_with_most_grants(tables), period=DASHBOARD_PERIOD, page=2
    )
    return UserDashboard(tables, request).sections()


def user_latest_indicators(
    spark: SparkSession,
    folder: str,
    choice: str = ALL_REGIONS_CHOICE,
    period: Period = DEFAULT_DASHBOARD_PERIOD,
) -> DataFrame:
    """Return the latest month's indicators per active user and region selected by `choice`."""
    tables = Tables(spark, folder)
    monthly = get_monthly_wide_rows(tables, period, tables.regions)
    latest = first_per_key(monthly, ["region_id"], [F.desc("month_date")]).select(
        "region_id", "month_date", "avg_monthly_sentiment", *VALUE_COLUMNS.values()
    )
    selected_regions = select_regions(
        get_visible_regions(tables.users, tables.grants, tables.regions), choice
    )
    return selected_regions.join(broadcast_if_small(latest), "region_id").select(
        "user_id", *latest.columns
    )
