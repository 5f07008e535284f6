"""Lightweight news text models, trained on existing sentiment labels and scores.

All use feature hashing, which needs no vocabulary and keeps the model size independent of the
corpus size. Each is trained on older articles and evaluated on a holdout of newer ones.
"""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from econpulse.functions.text import words
from econpulse.models import ConvergenceCriteria, count_training_examples
from econpulse.operators.relational import drop_incomplete, first_per_key
from econpulse.schemas import RAW_ROW_KEY
from econpulse.session import (
    repartition_to_cores,
    run_concurrently,
    materialize,
    make_work_dir_path,
)
from econpulse.settings import SENTIMENT_LABELS
from econpulse.sources.tables import Tables

log = logging.getLogger(__name__)

NUM_HASH_BUCKETS = 2**15
CLASSIFIER_HOLDOUT_START = date(2021, 1, 1)
SCORE_HOLDOUT_START = date(2022, 1, 1)

# L2 penalties apply to the summed loss, so regularization weakens as the training set grows.
LABEL_L2_PENALTY = 20
SCORE_L2_PENALTY = 5


def tokenize_article() -> Column:
    """Tokenize `title` and `content`, uppercasing title tokens so they get separate weights."""
    return F.concat(
        F.transform(words("title"), lambda word: F.upper(word)), words("content")
    )


def add_hashed_features(df: DataFrame, tokens: Column) -> DataFrame:
    """Add `features`, a binary vector of the hash buckets that the row's tokens map to."""
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=NUM_HASH_BUCKETS,
        binary=True,
    )
    return hashing_tf.transform(df.withColumn("words", tokens)).drop("words")


def compute_accuracy(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> float | None:
    return predictions.agg(
        F.avg((F.col(label_col) == F.col(prediction_col)).cast("int"))
    ).first()[0]


def build_labelled_examples(raw_news: DataFrame, scores: DataFrame) -> DataFrame:
    """Return one row per article that has both text and a cached label, with its `features`."""
    texts = first_per_key(
        drop_incomplete(raw_news, ["article_id", "title", "content"]),
        ["article_id"],
        RAW_ROW_KEY,
    )
    labels = drop_incomplete(scores, ["news_date"]).select(
        "article_id", "news_date", F.col("sentiment_label").alias("cached_label")
    )
    valid_labels = labels.filter(F.col("cached_label").isin(*SENTIMENT_LABELS))
    examples = first_per_key(
        valid_labels, ["article_id"], ["news_date", "cached_label"]
    ).join(texts, "article_id")
    return add_hashed_features(examples, tokenize_article()).select(
        *labels.columns, "features"
    )


def train_label_model(
    examples: DataFrame, until: ConvergenceCriteria = ConvergenceCriteria()
) -> LogisticRegressionModel:
    """Fit a logistic regression that predicts `cached_label` from `features`."""
    indexer = StringIndexerModel.from_labels(
        list(SENTIMENT_LABELS), "cached_label", "label"
    )
    classifier = LogisticRegression(
        family="multinomial",
        maxIter=until.max_steps,
        tol=until.tolerance,
        regParam=LABEL_L2_PENALTY / count_training_examples(examples),
        standardization=False,
    )
    model = classifier.fit(indexer.transform(examples))
    until.check("label model", model.summary.totalIterations)
    return model


def predict_labels(model: LogisticRegressionModel, articles: DataFrame) -> DataFrame:
    """Replace `features` with the predicted label, class probabilities and net sentiment score."""
    probability = vector_to_array("probability")
    predictions = model.transform(articles).select(
        *[name for name in articles.columns if name != "features"],
        F.lit(list(SENTIMENT_LABELS))[F.col("prediction").cast("int")].alias(
            "predicted_label"
        ),
        *[
            probability[index].alias(f"p_{label}")
            for index, label in enumerate(SENTIMENT_LABELS)
        ],
    )
    return predictions.withColumn(
        "sentiment_score", F.col("p_positive") - F.col("p_negative")
    )


def train_score_model(
    examples: DataFrame, until: ConvergenceCriteria = ConvergenceCriteria()
) -> LinearRegressionModel:
    """Fit a ridge regression that predicts `stored_score` from `features`."""
    regression = LinearRegression(
        labelCol="stored_score",
        maxIter=until.max_steps,
        tol=until.tolerance,
        regParam=SCORE_L2_PENALTY / count_training_examples(examples),
        standardization=False,
    )
    model = regression.fit(examples)
    until.check("score model", model.summary.totalIterations)
    return model


def sentiment_label_model(
    spark: SparkSession,
    folder: str,
    checked_from: date = CLASSIFIER_HOLDOUT_START,
    model_path: str | None = None,
    until: ConvergenceCriteria = ConvergenceCriteria(),
) -> DataFrame:
    """Train on cached labels before `checked_from` and predict labels for the holdout articles.

    The model is saved for reuse with `LogisticRegressionModel.load` and `predict_labels`.
    """
    tables = Tables(spark, folder)
    model_path = model_path or make_work_dir_path(spark, "label-model")
    examples = materialize(build_labelled_examples(tables.raw_news, tables.scores))
    is_holdout = F.col("news_date") >= checked_from
    model = train_label_model(examples.filter(~is_holdout), until)
    predictions = predict_labels(model, examples.filter(is_holdout))
    accuracy, _ = run_concurrently(
        spark,
        lambda: compute_accuracy(predictions, "cached_label", "predicted_label"),
        lambda: model.save(model_path),
    )
    log.info(
        "label model %s: accuracy %s from %s on", model_path, accuracy, checked_from
    )
    return predictions


def sentiment_score_backfill_model(
    spark: SparkSession,
    folder: str,
    checked_from: date = SCORE_HOLDOUT_START,
    until: ConvergenceCriteria = ConvergenceCriteria(),
) -> DataFrame:
    """Predict sentiment scores from headlines for unscored articles and the recent holdout set."""
    titled_df = drop_incomplete(
        repartition_to_cores(Tables(spark, folder).news, "article_id"), ["title"]
    )
    articles = materialize(
        add_hashed_features(titled_df, words("title")).select(
            "article_id",
            "news_date",
            F.col("sentiment_score").alias("stored_score"),
            "features",
        )
    )
    is_training = F.isnotnull("stored_score") & (F.col("news_date") < checked_from)
    model = train_score_model(articles.filter(is_training), until)
    clipped_score = F.least(F.greatest("prediction", F.lit(-1.0)), F.lit(1.0))
    predictions = model.transform(articles.filter(~is_training)).select(
        "article_id",
        "news_date",
        "stored_score",
        clipped_score.alias("predicted_score"),
    )
    residual = F.col("predicted_score") - F.col("stored_score")
    (rmse,) = predictions.agg(F.sqrt(F.avg(residual * residual))).first()
    log.info("score model: root mean squared error %s from %s on", rmse, checked_from)
    return predictions
