"""Row-level visibility of regions, news and assets, computed for all active users at once.

Users and rows are both mapped to scopes: global, one region or one company. Visibility is then an
equi-join on the scope key, and news is pre-aggregated per scope before the join to users. These are
data filters, not a security boundary: they do not restrict anyone who can read the files.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from econpulse.operators.joins import broadcast_if_small, allow_skew_split
from econpulse.operators.ordering import assign_ids, page_number, top_n_per_group
from econpulse.operators.relational import filter_period
from econpulse.plans.accounts import get_active_users
from econpulse.plans.dashboard import newest_first
from econpulse.schemas import NEWS
from econpulse.settings import (
    ADMIN_ROLE,
    COMPANY_ROLE,
    DASHBOARD_PERIOD,
    DEFAULT_DASHBOARD_PERIOD,
    PAGE_SIZE,
    Period,
)
from econpulse.sources.tables import Tables

# The menu entry that selects all of a user's regions.
ALL_REGIONS_CHOICE = "Global"

# Maximum block size when numbering a user's assets, so that no single task sorts them all.
ASSETS_PER_BLOCK = 20_000

_ASSET_COLUMNS = (
    "asset_id",
    "asset_name",
    "asset_class",
    "region_name",
    "company_name",
    "market_value",
    "currency_code",
    "as_of_date",
    "notes",
)
_SCOPE_KEY = ["scope_kind", "scope_id"]
_EVERYTHING, _REGION, _COMPANY = range(3)

UnscopedPolicy = Literal["all", "none"]


def _scope_struct(kind: int, id_col: str | None = None) -> Column:
    """Build a (scope_kind, scope_id) struct, which is null where the `id_col` column is null."""
    scope_id = F.col(id_col) if id_col else F.lit(0).cast("bigint")
    scope = F.struct(F.lit(kind).alias("scope_kind"), scope_id.alias("scope_id"))
    return F.when(scope_id.isNotNull(), scope)


def _explode_scopes(df: DataFrame, *narrower_scopes: Column) -> DataFrame:
    """Emit each row once for the global scope and once for each non-null narrower scope."""
    scopes = F.array(_scope_struct(_EVERYTHING), *narrower_scopes)
    return df.select("*", F.inline(scopes)).filter(F.isnotnull("scope_kind"))


def _is_admin_grant() -> Column:
    return F.col("role_name") == ADMIN_ROLE


def _resolve_region_scopes(
    users: DataFrame, grants: DataFrame, unscoped: UnscopedPolicy
) -> DataFrame:
    """Return each active user's distinct region scopes, with the reason for access in `basis`."""
    if unscoped not in ("all", "none"):
        raise ValueError(f"unscoped is 'all' or 'none', not {unscoped!r}")
    grants_by_user = grants.groupBy("user_id").agg(
        F.bool_or(_is_admin_grant() & F.isnull("region_id")).alias("global_admin"),
        F.collect_set(_scope_struct(_REGION, "region_id")).alias("named"),
    )
    basis = (
        F.when(F.col("global_admin"), "admin")
        .when(F.size("named") > 0, "grant")
        .when(F.lit(unscoped == "all"), "unscoped")
    )
    scopes = F.when(basis == "grant", F.col("named")).otherwise(
        F.array(_scope_struct(_EVERYTHING))
    )
    return (
        get_active_users(users)
        .join(grants_by_user, "user_id", "left")
        .filter(basis.isNotNull())
        .select("user_id", basis.alias("basis"), F.inline(scopes))
    )


def get_visible_regions(
    users: DataFrame,
    grants: DataFrame,
    regions: DataFrame,
    unscoped: UnscopedPolicy = "all",
) -> DataFrame:
    """Return one row per active user and visible region. Regions are not hierarchical.

    An admin grant without a region gives access to all regions. Other users see the regions in
    their grants. Users with no regional grant also see all regions, unless `unscoped` is "none".
    """
    return (
        _resolve_region_scopes(users, grants, unscoped)
        .join(_explode_scopes(regions, _scope_struct(_REGION, "region_id")), _SCOPE_KEY)
        .select("user_id", "region_id", "region_name", "basis")
    )


def select_regions(visible_regions: DataFrame, choice: str) -> DataFrame:
    """Filter visible regions by menu choice: keep all for `Global`, otherwise match by name."""
    if choice == ALL_REGIONS_CHOICE:
        return visible_regions
    return visible_regions.filter(F.col("region_name") == choice)


def build_region_menus(visible_regions: DataFrame) -> DataFrame:
    """Build each user's menu choices with their region ids, `Global` first and then by name."""
    choices = F.array_distinct(F.array(F.lit(ALL_REGIONS_CHOICE), "region_name"))
    menu_window = Window.partitionBy("user_id").orderBy(
        F.col("choice") != ALL_REGIONS_CHOICE, "choice"
    )
    return (
        visible_regions.withColumn("choice", F.explode(choices))
        .groupBy("user_id", "choice")
        .agg(F.sort_array(F.collect_list("region_id")).alias("region_ids"))
        .withColumn("position", F.row_number().over(menu_window).cast("bigint"))
        .select("user_id", "choice", "position", "region_ids")
    )


def compute_feed_totals(
    users: DataFrame,
    grants: DataFrame,
    regions: DataFrame,
    news: DataFrame,
    unscoped: UnscopedPolicy = "all",
) -> DataFrame:
    """Compute each active user's visible region, article and page counts and mean sentiment."""

    def aggregate_totals(totals: DataFrame, keys: list[str]) -> DataFrame:
        sum_cols = ("region_count", "article_count", "scored_count", "score_sum")
        return totals.groupBy(keys).agg(
            *[F.sum(name).alias(name) for name in sum_cols],
            F.max("newest_date").alias("newest_date"),
        )

    per_region = news.groupBy("region_id").agg(
        F.count("*").alias("article_count"),
        F.count("sentiment_score").alias("scored_count"),
        F.sum("sentiment_score").alias("score_sum"),
        F.max("news_date").alias("newest_date"),
    )
    region_totals = regions.withColumn("region_count", F.lit(1)).join(
        per_region, "region_id", "left"
    )
    per_scope = aggregate_totals(
        _explode_scopes(region_totals, _scope_struct(_REGION, "region_id")), _SCOPE_KEY
    )
    per_user_scope = _resolve_region_scopes(users, grants, unscoped).join(
        allow_skew_split(per_scope), _SCOPE_KEY, "left"
    )
    return (
        aggregate_totals(per_user_scope, ["user_id"])
        .fillna({"region_count": 0, "article_count": 0})
        .select(
            "user_id",
            "region_count",
            "article_count",
            page_number("article_count").alias("page_count"),
            F.try_divide("score_sum", "scored_count").alias("avg_sentiment"),
            "newest_date",
        )
    )


def get_first_feed_pages(
    users: DataFrame,
    grants: DataFrame,
    regions: DataFrame,
    news: DataFrame,
    page_size: int = PAGE_SIZE,
    unscoped: UnscopedPolicy = "all",
) -> DataFrame:
    """Return each active user's newest `page_size` visible articles, with their `position`.

    A user's top N articles are a subset of their regions' top N, so only those are ranked.
    """
    per_region = top_n_per_group(news, ["region_id"], newest_first(), page_size)
    matched_news = per_region.join(regions, "region_id", "left_semi")
    scoped_news = _explode_scopes(matched_news, _scope_struct(_REGION, "region_id"))
    per_scope = top_n_per_group(scoped_news, _SCOPE_KEY, newest_first(), page_size)
    candidates = _resolve_region_scopes(users, grants, unscoped).join(
        allow_skew_split(per_scope), _SCOPE_KEY
    )
    pages = top_n_per_group(candidates, ["user_id"], newest_first(), page_size)
    return pages.select("user_id", "position", *news.columns)


def _resolve_asset_scopes(users: DataFrame, grants: DataFrame) -> DataFrame:
    """Return each active user's distinct asset scopes, keeping only their broadest scope kind."""
    admin_scope = F.coalesce(
        _scope_struct(_REGION, "region_id"), _scope_struct(_EVERYTHING)
    )
    company_scope = F.when(
        F.col("role_name") == COMPANY_ROLE, _scope_struct(_COMPANY, "company_id")
    )
    scope = F.when(_is_admin_grant(), admin_scope).otherwise(company_scope)
    granted_scopes = grants.filter(scope.isNotNull()).select(
        "user_id", F.inline(F.array(scope))
    )
    broadest_kinds = (
        granted_scopes.groupBy("user_id")
        .agg(F.min("scope_kind").alias("scope_kind"))
        .join(get_active_users(users), "user_id", "left_semi")
    )
    return granted_scopes.distinct().join(
        allow_skew_split(broadest_kinds), ["user_id", "scope_kind"], "left_semi"
    )


def _rank_assets(
    assets: DataFrame, regions: DataFrame, companies: DataFrame
) -> DataFrame:
    enriched_assets = assets.join(
        regions.select("region_id", "region_name"), "region_id", "left"
    ).join(companies.select("company_id", "company_name"), "company_id", "left")
    return assign_ids(
        enriched_assets, [F.desc("as_of_date"), "asset_name", "asset_id"], "rank"
    )


def get_user_assets(
    user: DataFrame,
    grants: DataFrame,
    assets: DataFrame,
    regions: DataFrame,
    companies: DataFrame,
) -> DataFrame:
    """Single-user `get_visible_assets` that omits `user_id` and ranks only that user's assets."""
    user_scopes = broadcast_if_small(_resolve_asset_scopes(user, grants))
    scoped_assets = _explode_scopes(
        assets,
        _scope_struct(_REGION, "region_id"),
        _scope_struct(_COMPANY, "company_id"),
    )
    ranked_assets = _rank_assets(
        scoped_assets.join(user_scopes, _SCOPE_KEY, "left_semi"), regions, companies
    )
    return ranked_assets.select(F.col("rank").alias("position"), *_ASSET_COLUMNS)


def get_visible_assets(
    users: DataFrame,
    grants: DataFrame,
    assets: DataFrame,
    regions: DataFrame,
    companies: DataFrame,
    block_size: int = ASSETS_PER_BLOCK,
) -> DataFrame:
    """Return one row per active user and visible asset, with its `position`, newest first.

    An admin grant without a region gives access to every asset. Regional admins see their regions'
    assets and their company grants are ignored. Company users see their companies' assets, and
    other users see none.

    All users share one sort order, so assets are ranked once and split into blocks. A position is
    the row number within a block plus the user's row count in earlier blocks. This avoids skew by
    spreading a user with global access over as many tasks as there are blocks.
    """
    ranked_assets = _rank_assets(assets, regions, companies)
    scoped_assets = _explode_scopes(
        ranked_assets.withColumn("block", F.floor(F.col("rank") / block_size)),
        _scope_struct(_REGION, "region_id"),
        _scope_struct(_COMPANY, "company_id"),
    )
    block_counts = allow_skew_split(scoped_assets.groupBy(*_SCOPE_KEY, "block").count())
    user_blocks = _resolve_asset_scopes(users, grants).join(block_counts, _SCOPE_KEY)
    running_count = F.sum("count").over(Window.partitionBy("user_id").orderBy("block"))
    offsets = (
        user_blocks.groupBy("user_id", "block")
        .agg(F.sum("count").alias("count"))
        .select("user_id", "block", (running_count - F.col("count")).alias("earlier"))
    )
    block_row_number = F.row_number().over(
        Window.partitionBy("user_id", "block").orderBy("rank")
    )
    return (
        user_blocks.join(offsets, ["user_id", "block"])
        .join(scoped_assets, [*_SCOPE_KEY, "block"])
        .select(
            "user_id",
            (F.col("earlier") + block_row_number).alias("position"),
            *_ASSET_COLUMNS,
        )
    )


def allowed_regions(
    spark: SparkSession, folder: str, unscoped: UnscopedPolicy = "all"
) -> DataFrame:
    """Return the regions whose indicators and news each active user can access, with `basis`."""
    tables = Tables(spark, folder)
    return get_visible_regions(tables.users, tables.grants, tables.regions, unscoped)


def user_region_menu(spark: SparkSession, folder: str) -> DataFrame:
    """Return each active user's region menu."""
    return build_region_menus(allowed_regions(spark, folder))


def user_dashboard_totals(
    spark: SparkSession, folder: str, period: Period = DASHBOARD_PERIOD
) -> DataFrame:
    """Return each active user's news feed totals and mean sentiment for a period."""
    tables = Tables(spark, folder)
    news = filter_period(
        tables.read_table(NEWS, years=period.years), "news_date", period
    )
    return compute_feed_totals(tables.users, tables.grants, tables.regions, news)


def user_first_feed_page(
    spark: SparkSession, folder: str, period: Period = DEFAULT_DASHBOARD_PERIOD
) -> DataFrame:
    """Return the first page of each active user's news feed."""
    tables = Tables(spark, folder)
    news = filter_period(
        tables.read_table(NEWS, years=period.years), "news_date", period
    ).select("article_id", "news_date", "title", "region_id", "sentiment_score")
    return get_first_feed_pages(tables.users, tables.grants, tables.regions, news)


def accessible_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the assets that each active user can access through their roles, newest first."""
    tables = Tables(spark, folder)
    return get_visible_assets(
        tables.users, tables.grants, tables.assets, tables.regions, tables.companies
    )
