"""One-month-ahead inflation forecasts, from a single linear model for all agencies."""

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from econpulse.functions.dates import month_index, month_start
from econpulse.models import count_training_examples
from econpulse.operators.joins import broadcast_if_small
from econpulse.operators.relational import drop_incomplete, first_per_key
from econpulse.operators.timeseries import percent_change
from econpulse.plans.studies import get_price_levels
from econpulse.plans.views import REGION_MONTH_KEY
from econpulse.session import run_concurrently, materialize, make_work_dir_path
from econpulse.sources.tables import Tables

log = logging.getLogger(__name__)

BACKTEST_START_DATE = date(2020, 1, 1)
PREDICTORS = [
    "inflation",
    "quarter_mean",
    "year_mean",
    "regional_inflation",
    "regional_mood",
]

# Neutral pseudo-articles added to each month, to shrink sentiment toward zero when data is sparse.
NEUTRAL_PRIOR_ARTICLES = 3

# Small ridge penalty: agency and regional inflation are collinear in single-agency regions.
REG_PARAM = 0.1


def build_forecast_features(prices: DataFrame, news: DataFrame) -> DataFrame:
    """Build features per agency and target `month_date`, using data up to the previous month.

    Each price yields a row for the following month. Predictors and the label, `actual_inflation`,
    are null when the prices they depend on are missing.
    """

    def rolling_mean(start: int, end: int) -> Column:
        window = Window.partitionBy("agency_id").orderBy(month_index("month_date"))
        return F.avg("inflation").over(window.rangeBetween(start, end))

    inflation = percent_change("indicator_value", ["agency_id"]).alias("inflation")
    agency_features = materialize(
        prices.select("agency_id", *REGION_MONTH_KEY, inflation).withColumns(
            {
                "quarter_mean": rolling_mean(-2, 0),
                "year_mean": rolling_mean(-11, 0),
                "actual_inflation": rolling_mean(1, 1),
            }
        )
    )
    sentiment = F.sum("sentiment_score") / (
        F.count("sentiment_score") + NEUTRAL_PRIOR_ARTICLES
    )
    sentiment_df = news.groupBy(
        month_start("news_date").alias("month_date"), "region_id"
    ).agg(sentiment.alias("regional_mood"))
    region_features = (
        agency_features.groupBy(REGION_MONTH_KEY)
        .agg(F.avg("inflation").alias("regional_inflation"))
        .join(sentiment_df, REGION_MONTH_KEY, "left")
        .fillna({"regional_mood": 0.0})
    )
    return agency_features.join(
        broadcast_if_small(region_features), REGION_MONTH_KEY
    ).withColumn("month_date", F.add_months("month_date", 1))


def impute_predictors(features: DataFrame, default_inflation: float) -> DataFrame:
    """Fill null predictors with regional inflation, falling back to `default_inflation`."""
    fill_value = F.coalesce("regional_inflation", F.lit(default_inflation))
    return features.withColumns(
        {name: F.coalesce(name, fill_value) for name in PREDICTORS}
    )


def train_forecaster(features: DataFrame) -> PipelineModel:
    """Fit a ridge regression in one pass, on the rows with non-null predictors and label."""
    examples = drop_incomplete(features, [*PREDICTORS, "actual_inflation"])
    regression = LinearRegression(
        labelCol="actual_inflation",
        predictionCol="predicted_inflation",
        solver="normal",
        regParam=REG_PARAM / count_training_examples(examples),
    )
    stages = [VectorAssembler(inputCols=PREDICTORS, outputCol="features"), regression]
    return Pipeline(stages=stages).fit(examples)


def inflation_forecast(
    spark: SparkSession,
    folder: str,
    backtest_start: date = BACKTEST_START_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Train on months before `backtest_start` and return forecasts and actuals for the rest.

    The model is saved. Load it with `PipelineModel.load(model_path)` to score the output of
    `build_forecast_features`.
    """
    tables = Tables(spark, folder)
    model_path = model_path or make_work_dir_path(spark, "inflation-model")
    features = build_forecast_features(get_price_levels(tables), tables.news)
    is_holdout = F.col("month_date") >= backtest_start
    model = train_forecaster(features.filter(~is_holdout))
    holdout_df = drop_incomplete(
        features.filter(is_holdout), [*PREDICTORS, "actual_inflation"]
    )
    backtest = model.transform(holdout_df).select(
        "agency_id", "month_date", "actual_inflation", "predicted_inflation"
    )
    abs_error = F.abs(F.col("predicted_inflation") - F.col("actual_inflation"))
    mae_df = backtest.agg(F.avg(abs_error))
    (mae,), _ = run_concurrently(spark, mae_df.first, lambda: model.save(model_path))
    log.info(
        "inflation model %s: mean absolute error %s in the backtest", model_path, mae
    )
    return backtest


def inflation_outlook(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Forecast the month after each agency's latest price, using a saved or newly trained model.

    If the preceding month's price is missing, as for a quarterly agency, `previous_inflation` is
    null and the forecast falls back on regional inflation.
    """
    tables = Tables(spark, folder)
    features = build_forecast_features(get_price_levels(tables), tables.news)
    model = PipelineModel.load(model_path) if model_path else train_forecaster(features)
    latest = first_per_key(features, ["agency_id"], [F.desc("month_date")])
    latest = latest.withColumn("previous_inflation", F.col("inflation"))
    mean_inflation = features.agg(F.avg("inflation")).first()[0] or 0.0
    return model.transform(impute_predictors(latest, mean_inflation)).select(
        "agency_id",
        "region_id",
        "month_date",
        "previous_inflation",
        "predicted_inflation",
    )
