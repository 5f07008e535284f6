"""Group companies into connected components based on shared user access."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from econpulse.operators.components import connected_components
from econpulse.operators.joins import allow_skew_split
from econpulse.plans.accounts import get_active_users
from econpulse.session import materialize
from econpulse.settings import COMPANY_ROLE
from econpulse.sources.tables import Tables


def group_companies(
    companies: DataFrame, users: DataFrame, grants: DataFrame
) -> DataFrame:
    """Return each company's group id (its group's lowest id) and the group's company/user counts.

    Two companies are connected if an active user has company grants for both. Linking each user's
    companies to their lowest company id yields the same components as all pairs, with far fewer
    edges.
    """
    memberships = materialize(
        grants.filter(F.col("role_name") == COMPANY_ROLE)
        .join(get_active_users(users), "user_id", "left_semi")
        .join(companies, "company_id", "left_semi")
        .select("user_id", "company_id")
    )
    min_company_ids = memberships.groupBy("user_id").agg(
        F.min("company_id").alias("home_id")
    )
    edges = memberships.join(allow_skew_split(min_company_ids), "user_id")
    components = connected_components(edges, "company_id", "home_id").toDF(
        "company_id", "group_id"
    )
    user_counts = min_company_ids.groupBy(F.col("home_id").alias("company_id")).count()
    grouped = (
        companies.join(components, "company_id", "left")
        .join(user_counts, "company_id", "left")
        .select(
            "company_id",
            F.coalesce("group_id", "company_id").alias("group_id"),
            "count",
        )
    )
    sizes = grouped.groupBy("group_id").agg(
        F.count("*").alias("group_companies"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("group_users"),
    )
    return grouped.join(allow_skew_split(sizes), "group_id").select(
        "company_id", *sizes.columns
    )


def company_access_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report groups of companies that share users, for reviewing data isolation."""
    tables = Tables(spark, folder)
    return group_companies(tables.companies, tables.users, tables.grants)
