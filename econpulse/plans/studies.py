"""Statistical analyses of the relationship between news sentiment and the stored indicators."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from econpulse.functions.dates import month_start
from econpulse.operators.joins import broadcast_if_small, salted_join
from econpulse.operators.relational import drop_incomplete
from econpulse.operators.statistics import exact_quantiles
from econpulse.operators.timeseries import (
    pivot_series,
    join_as_of,
    lag_months,
    percent_change,
)
from econpulse.plans.views import (
    REGION_MONTH_KEY,
    VALUE_COLUMNS,
    monthly_sentiment,
    get_indicator_observations,
    with_mom_change,
)
from econpulse.schemas import MACRO, STORED_SERIES_KEY
from econpulse.settings import CONSUMER_PRICES, POLICY_RATE
from econpulse.sources.tables import Tables

# A variable is treated as constant if its standard deviation is below the tolerance, and two
# variables as collinear if their absolute correlation is above the threshold.
CORRELATION_CONSTANT_TOLERANCE = 1e-9
REGRESSION_CONSTANT_TOLERANCE = 1e-6
COLLINEARITY_THRESHOLD = 0.999


def get_price_levels(tables: Tables) -> DataFrame:
    """Return stored consumer prices for known agencies, dropping non-positive values as invalid."""
    return get_indicator_observations(tables, CONSUMER_PRICES).filter(
        F.col("indicator_value") > 0
    )


def compute_agency_inflation(prices: DataFrame, months: int) -> DataFrame:
    """Compute each agency's `inflation` in percent over `months`, where both prices exist."""
    inflation = percent_change("indicator_value", ["agency_id"], months).alias(
        "inflation"
    )
    return drop_incomplete(
        prices.select("agency_id", *REGION_MONTH_KEY, inflation), ["inflation"]
    )


def aggregate_daily_sentiment(news: DataFrame) -> DataFrame:
    """Aggregate scored articles into `scored_count` and `score_sum` per region and day."""
    return (
        drop_incomplete(news, ["region_id", "sentiment_score"])
        .groupBy("region_id", "news_date")
        .agg(
            F.count("*").alias("scored_count"),
            F.sum("sentiment_score").alias("score_sum"),
        )
    )


def aggregate_sentiment_around_month_starts(news: DataFrame, days: int) -> DataFrame:
    """Aggregate sentiment per region over the `days` days before and after each month start.

    The first day of the month belongs to the "after" window.
    """
    candidate_months = F.sequence(
        month_start(F.date_sub("news_date", days)),
        month_start(F.date_add("news_date", days)),
        F.expr("INTERVAL 1 MONTH"),
    )
    day_offset = F.datediff("news_date", "month_date")
    window_filters = {
        "before": day_offset.between(-days, -1),
        "after": day_offset.between(0, days - 1),
    }
    agg_exprs = []
    for prefix, in_window in window_filters.items():
        count = F.sum(F.when(in_window, F.col("scored_count")))
        mean = F.sum(F.when(in_window, F.col("score_sum"))) / count
        agg_exprs += [count.alias(f"{prefix}_count"), mean.alias(f"{prefix}_sentiment")]
    days_by_month = aggregate_daily_sentiment(news).withColumn(
        "month_date", F.explode(candidate_months)
    )
    return days_by_month.groupBy(REGION_MONTH_KEY).agg(*agg_exprs)


def rolling_sentiment(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Compute daily and rolling mean sentiment per region, weighting each article equally."""
    trailing_window = (
        Window.partitionBy("region_id")
        .orderBy(F.unix_date("news_date"))
        .rangeBetween(1 - days, 0)
    )
    trailing_count = F.sum("scored_count").over(trailing_window)
    return aggregate_daily_sentiment(Tables(spark, folder).news).select(
        "region_id",
        "news_date",
        F.col("scored_count").alias("day_count"),
        (F.col("score_sum") / F.col("scored_count")).alias("day_sentiment"),
        trailing_count.alias("trailing_count"),
        (F.sum("score_sum").over(trailing_window) / trailing_count).alias(
            "trailing_sentiment"
        ),
    )


def rate_change_event_study(
    spark: SparkSession, folder: str, min_change: float = 0.125, days: int = 30
) -> DataFrame:
    """Return policy rate changes of at least `min_change`, with regional sentiment before and after."""
    tables = Tables(spark, folder)
    change = F.col("indicator_mom")
    rate_changes = with_mom_change(
        get_indicator_observations(tables, POLICY_RATE)
    ).filter(F.abs(change) >= min_change)
    event_sentiment = broadcast_if_small(
        aggregate_sentiment_around_month_starts(tables.news, days)
    )
    return (
        rate_changes.join(event_sentiment, REGION_MONTH_KEY, "left")
        .fillna({"before_count": 0, "after_count": 0})
        .select(
            "agency_id",
            *REGION_MONTH_KEY,
            change.alias("rate_change"),
            F.when(change > 0, "hike").otherwise("cut").alias("direction"),
            "before_count",
            "before_sentiment",
            "after_count",
            "after_sentiment",
        )
    )


def sentiment_indicator_lead_lag(
    spark: SparkSession, folder: str, max_lead: int = 6, min_pairs: int = 12
) -> DataFrame:
    """Correlate each series' monthly changes with regional sentiment at each lead and lag.

    A positive `lead_months` means that sentiment leads the indicator. The small sentiment table is
    replicated per lead, so the observations are shuffled only once, to compute their changes.
    """
    tables = Tables(spark, folder)
    leads = F.explode(F.sequence(F.lit(-max_lead), F.lit(max_lead)))
    shifted_sentiment = (
        drop_incomplete(monthly_sentiment(tables.news))
        .withColumn("lead_months", leads)
        .withColumn("month_date", F.add_months("month_date", "lead_months"))
    )
    change_col = "indicator_mom"
    sentiment_col = "avg_monthly_sentiment"
    change_stddev = F.stddev_samp(change_col)
    sentiment_stddev = F.stddev_samp(sentiment_col)
    correlation = F.when(
        F.least(change_stddev, sentiment_stddev) >= CORRELATION_CONSTANT_TOLERANCE,
        F.covar_samp(change_col, sentiment_col) / (change_stddev * sentiment_stddev),
    )
    # Repartition by series to avoid skew: the join leaves all of an agency's series in one task.
    observations = tables.macro.join(tables.agencies, "agency_id").repartition(
        *STORED_SERIES_KEY
    )
    return (
        drop_incomplete(with_mom_change(observations), [change_col])
        .join(broadcast_if_small(shifted_sentiment), REGION_MONTH_KEY)
        .groupBy(*STORED_SERIES_KEY, "lead_months")
        .agg(F.count("*").alias("pair_count"), correlation.alias("correlation"))
        .filter(F.col("pair_count") >= min_pairs)
    )


def inflation_sentiment_regression(
    spark: SparkSession, folder: str, min_samples: int = 24
) -> DataFrame:
    """Regress next month's inflation on this month's inflation and sentiment, per agency.

    Least squares with two predictors has a closed form in the means and covariances, so a single
    aggregation fits all agencies. Agencies with constant or collinear data are excluded.
    """
    tables = Tables(spark, folder)
    x = "inflation"
    z = "avg_monthly_sentiment"
    y = "next_inflation"
    samples = (
        compute_agency_inflation(get_price_levels(tables), 1)
        .withColumn(y, lag_months(x, ["agency_id"], -1))
        .join(broadcast_if_small(monthly_sentiment(tables.news)), REGION_MONTH_KEY)
    )
    cov_pairs = {
        "xx": (x, x),
        "zz": (z, z),
        "yy": (y, y),
        "xz": (x, z),
        "xy": (x, y),
        "zy": (z, y),
    }
    moments = (
        drop_incomplete(samples, [z, y])
        .groupBy("agency_id")
        .agg(
            F.count("*").alias("sample_count"),
            *[F.avg(name).alias(name) for name in (x, z, y)],
            *[F.covar_samp(*pair).alias(name) for name, pair in cov_pairs.items()],
        )
    )
    xx, zz, yy, xz, xy, zy = map(F.col, cov_pairs)
    determinant = xx * zz - xz * xz
    inflation_coef = (xy * zz - zy * xz) / determinant
    sentiment_coef = (zy * xx - xy * xz) / determinant
    return moments.filter(
        (F.col("sample_count") >= min_samples)
        & (F.least(xx, zz, yy) > REGRESSION_CONSTANT_TOLERANCE**2)
        & (xz * xz < COLLINEARITY_THRESHOLD**2 * xx * zz)
    ).select(
        "agency_id",
        "sample_count",
        (F.col(y) - inflation_coef * F.col(x) - sentiment_coef * F.col(z)).alias(
            "intercept"
        ),
        inflation_coef.alias("inflation_coef"),
        sentiment_coef.alias("sentiment_coef"),
        ((inflation_coef * xy + sentiment_coef * zy) / yy).alias("r_squared"),
    )


def news_with_latest_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each article to its region's latest headline indicators before its month."""
    tables = Tables(spark, folder)
    observations = get_indicator_observations(tables, *VALUE_COLUMNS)
    timeline = pivot_series(
        observations, ["region_id"], VALUE_COLUMNS, "indicator_value"
    )
    articles = tables.news.select(
        "article_id", "news_date", "region_id", "sentiment_score"
    )
    return join_as_of(
        articles, timeline, "region_id", F.add_months(month_start("news_date"), -1)
    )


def agency_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Find conflicting values among a region's agencies, and the agency the wide view uses."""
    tables = Tables(spark, folder)
    keys = [*REGION_MONTH_KEY, "indicator_code"]
    value_col = "indicator_value"
    # Salt the join to handle skew: a few headline indicators account for most of the rows.
    observations = salted_join(
        tables.read_table(MACRO, complete=[value_col]),
        tables.indicators,
        ["indicator_id"],
    )
    observations = observations.join(tables.agencies, "agency_id")
    value_desc_key = F.struct((-F.col(value_col)).alias("negated"), "agency_code")
    value_stats = exact_quantiles(
        observations.select(*keys, value_col, "agency_code"),
        keys,
        value_col,
        {"median_value": 0.5},
        F.count("*").alias("agency_count"),
        F.min(value_col).alias("min_value"),
        F.max(value_col).alias("max_value"),
        F.min(value_desc_key)["agency_code"].alias("max_agency_code"),
    )
    return value_stats.filter(F.col("min_value") < F.col("max_value")).select(
        *keys,
        "agency_count",
        "min_value",
        "median_value",
        "max_value",
        "max_agency_code",
    )
