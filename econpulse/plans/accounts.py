"""User and grant reports: access views, login records and an access scope audit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from econpulse.functions.text import caseless_key, null_if_empty, strip
from econpulse.operators.relational import first_per_key
from econpulse.plans.views import REGION_COLUMNS, register_temp_view
from econpulse.settings import ADMIN_ROLE, COMPANY_ROLE
from econpulse.sources.tables import Tables

PROFILE_COLUMNS = (
    "user_id",
    "username",
    "email",
    "first_name",
    "last_name",
    "is_active",
)
LOGIN_COLUMNS = (
    "user_id",
    "username",
    "password_hash",
    "salt",
    "email",
    "is_active",
    "updated_at",
)


def _enrich_grants(
    grants: DataFrame, companies: DataFrame, regions: DataFrame
) -> DataFrame:
    """Left-join company and region attributes to grants. Unmatched ids get null attributes."""
    return grants.join(
        companies.select("company_id", "company_name"), "company_id", "left"
    ).join(regions.select(*REGION_COLUMNS), "region_id", "left")


def _collect_sorted_set(column: Column | str) -> Column:
    return F.sort_array(F.collect_set(column))


def build_user_permissions(
    grants: DataFrame,
    users: DataFrame,
    companies: DataFrame,
    regions: DataFrame,
    roles: DataFrame | None = None,
) -> DataFrame:
    """Return one row per grant of an existing user, including inactive users.

    If `roles` is given, the role id and description are added.
    """
    profiles = users.select(*PROFILE_COLUMNS)
    enriched = _enrich_grants(grants, companies, regions).join(profiles, "user_id")
    role_columns = ["role_name"]
    if roles is not None:
        description = F.col("description").alias("role_description")
        role_details = roles.select("role_id", "role_name", description)
        enriched = enriched.join(role_details, "role_name", "left")
        role_columns = role_details.columns
    return enriched.select(
        *PROFILE_COLUMNS,
        *role_columns,
        "company_id",
        "company_name",
        "region_id",
        "region_name",
        "region_code",
        "region_type",
        "access_id",
        F.col("created_at").alias("access_created_at"),
    )


def build_user_access_summary(
    grants: DataFrame, users: DataFrame, companies: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return one row per user with sorted, comma-separated roles, companies and regions."""

    def concat_distinct(column: str) -> Column:
        values = _collect_sorted_set(column)
        return F.when(F.size(values) > 0, F.array_join(values, ", "))

    summary = (
        _enrich_grants(grants, companies, regions)
        .groupBy("user_id")
        .agg(
            concat_distinct("role_name").alias("assigned_roles"),
            F.count("*").alias("total_grants"),
            concat_distinct("company_name").alias("accessible_companies"),
            concat_distinct("region_name").alias("accessible_regions"),
        )
    )
    profiles = users.select(*PROFILE_COLUMNS)
    return profiles.join(summary, "user_id", "left").fillna({"total_grants": 0})


def select_login_columns(users: DataFrame) -> DataFrame:
    """Select the login columns for all accounts."""
    return users.select(*LOGIN_COLUMNS)


def get_active_users(users: DataFrame, attempts: DataFrame | None = None) -> DataFrame:
    """Return login records for all active accounts, or one per matching `typed_name` in `attempts`.

    Matching is case-insensitive and accent-sensitive, and ignores whitespace around `typed_name`.
    If several accounts match, the lowest user id is kept. The application must verify the password.
    """
    accounts = select_login_columns(users).filter("is_active")
    if attempts is None:
        return accounts
    accounts_by_name = first_per_key(
        accounts.withColumn("name_key", caseless_key("username")),
        ["name_key"],
        ["user_id"],
    )
    attempted_names = attempts.select("typed_name").distinct()
    return (
        attempted_names.withColumn("name_key", F.lower(strip("typed_name")))
        .join(accounts_by_name, "name_key")
        .drop("name_key")
    )


def capabilities(
    users: DataFrame, grants: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return each active user's sorted roles, company names and role-based permission flags."""
    grants_by_user = (
        grants.join(companies, "company_id", "left")
        .groupBy("user_id")
        .agg(
            _collect_sorted_set("role_name").alias("role_names"),
            _collect_sorted_set(null_if_empty("company_name")).alias("company_names"),
        )
    )
    roles = F.coalesce("role_names", F.array())
    return (
        get_active_users(users)
        .join(grants_by_user, "user_id", "left")
        .select(
            "user_id",
            roles.alias("role_names"),
            F.coalesce("company_names", F.array()).alias("company_names"),
            F.array_contains(roles, ADMIN_ROLE).alias("is_admin"),
            F.arrays_overlap(roles, F.lit([ADMIN_ROLE, COMPANY_ROLE])).alias(
                "can_view_assets"
            ),
        )
    )


def audit_access_scopes(users: DataFrame, grants: DataFrame) -> DataFrame:
    """Flag active users whose effective access differs from their grants, one row per finding.

    - `open_by_default`: a non-admin has no region-scoped grant, so all regions are visible.
    - `narrowed`: a region-scoped grant restricts the access that an unscoped grant would give.
    - `company_admin_sees_all`: an admin grant is scoped only to a company, which restricts nothing.
    - `company_grant_ignored`: a regional admin's company grant gives no access to assets.
    """
    is_admin = F.col("role_name") == ADMIN_ROLE
    has_region = F.isnotnull("region_id")
    has_company = F.isnotnull("company_id")
    grant_types = {
        "admin": is_admin,
        "global_admin": is_admin & ~has_region,
        "company_admin": is_admin & has_company & ~has_region,
        "regional": has_region,
        "unscoped": ~has_region,
        "company": (F.col("role_name") == COMPANY_ROLE) & has_company,
    }
    grants_by_user = grants.groupBy("user_id").agg(
        F.count("*").alias("grant_count"),
        *[F.bool_or(condition).alias(name) for name, condition in grant_types.items()],
    )
    rules = {
        "open_by_default": ~F.col("admin") & ~F.col("regional"),
        "narrowed": F.col("regional") & F.col("unscoped") & ~F.col("global_admin"),
        "company_admin_sees_all": F.col("company_admin"),
        "company_grant_ignored": F.col("admin")
        & ~F.col("global_admin")
        & F.col("company"),
    }
    findings = F.array_compact(
        F.array(*[F.when(rule, name) for name, rule in rules.items()])
    )
    return (
        get_active_users(users)
        .join(grants_by_user, "user_id", "left")
        .fillna({"grant_count": 0} | dict.fromkeys(grant_types, False))
        .select(
            "user_id", F.explode(findings).alias("finding"), "username", "grant_count"
        )
    )


def user_permissions_view(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return a view of grants denormalized with user, role, company and region."""
    tables = Tables(spark, folder)
    view = build_user_permissions(
        tables.grants, tables.users, tables.companies, tables.regions
    )
    return register_temp_view(view, "user_permissions_view")


def user_access_summary_view(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return a view with one summary row per user, for access reviews."""
    tables = Tables(spark, folder)
    view = build_user_access_summary(
        tables.grants, tables.users, tables.companies, tables.regions
    )
    return register_temp_view(view, "user_access_summary_view")


def user_login_view(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return a view that exposes only the account columns needed for login."""
    return register_temp_view(
        select_login_columns(Tables(spark, folder).users), "user_login_view"
    )


def user_capabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Report each active user's roles, companies, and access to admin pages and assets."""
    tables = Tables(spark, folder)
    return capabilities(tables.users, tables.grants, tables.companies)


def access_scope_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report active users whose effective access is broader or narrower than their grants imply."""
    tables = Tables(spark, folder)
    return audit_access_scopes(tables.users, tables.grants)
