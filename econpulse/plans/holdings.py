"""Asset valuation reports: company exposure and inflation-adjusted values."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from econpulse.functions.dates import month_start
from econpulse.operators.relational import first_per_key
from econpulse.operators.timeseries import join_as_of
from econpulse.plans.studies import compute_agency_inflation, get_price_levels
from econpulse.plans.views import REGION_MONTH_KEY
from econpulse.settings import STUDY_PERIOD
from econpulse.sources.tables import Tables


def get_latest_valuations(assets: DataFrame, as_of: date) -> DataFrame:
    """Return each holding's latest valuation on or before `as_of`.

    Ties on valuation date are resolved in favor of the most recently created record.
    """
    company_assets = assets.filter(
        (F.col("as_of_date") <= as_of) & F.isnotnull("company_id")
    )
    latest_first = [F.desc("as_of_date"), F.desc("created_at"), F.desc("asset_id")]
    return first_per_key(company_assets, ["company_id", "asset_name"], latest_first)


def company_asset_exposure(
    spark: SparkSession, folder: str, as_of: date = STUDY_PERIOD.end
) -> DataFrame:
    """Sum the latest valuations by company, asset class and currency, without FX conversion."""
    tables = Tables(spark, folder)
    totals = (
        get_latest_valuations(tables.assets, as_of)
        .groupBy("company_id", "asset_class", "currency_code")
        .agg(
            F.count("*").alias("holding_count"),
            F.count_if(F.isnull("market_value")).alias("unvalued_count"),
            F.sum("market_value").alias("total_value"),
            F.max("as_of_date").alias("latest_date"),
        )
    )
    return tables.companies.select("company_id", "company_name").join(
        totals, "company_id"
    )


def asset_inflation_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Deflate each valuation by its region's latest YoY inflation as of the valuation month.

    Regional inflation is the unweighted mean across the region's agencies.
    """
    tables = Tables(spark, folder)
    regional_inflation = (
        compute_agency_inflation(get_price_levels(tables), 12)
        .groupBy(REGION_MONTH_KEY)
        .agg(F.avg("inflation").alias("inflation_yoy"))
        .withColumn("inflation_month", F.col("month_date"))
    )
    price_ratio = 1 + F.col("inflation_yoy") / 100
    real_value = F.try_divide(F.col("market_value").cast("double"), price_ratio)
    return join_as_of(
        tables.assets, regional_inflation, "region_id", month_start("as_of_date")
    ).select(
        "asset_id",
        "company_id",
        "asset_class",
        "market_value",
        "inflation_month",
        "inflation_yoy",
        real_value.alias("real_value"),
    )
