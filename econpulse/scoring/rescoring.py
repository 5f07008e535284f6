"""Rescoring of stored news with a new classifier."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from econpulse.operators.joins import salted_join
from econpulse.plans.lake import is_usable, prepare_articles, match_raw_rows
from econpulse.schemas import NEWS, RAW_ROW_KEY
from econpulse.scoring.classifiers import ClassifierFactory, letter_count_classifier
from econpulse.scoring.runs import ARTICLE_COLUMNS, score_all_or_raise
from econpulse.session import materialize
from econpulse.sources.tables import Tables
from econpulse.warehouse.store import Warehouse

log = logging.getLogger(__name__)

_SENTIMENT_COLUMNS = ("sentiment_score", "sentiment_label")


def rescore_news(
    warehouse: Warehouse,
    raw_news: DataFrame,
    make_classifier: ClassifierFactory,
    run_folder: str,
) -> DataFrame:
    """Rescore stored articles from their raw text and update their sentiment atomically.

    Returns each `article_id` with its `previous_score` and `outcome`. An article is left unchanged
    if it has no matching raw row ("no_text"), if that row is rejected ("unusable"), or if that row
    has a different date and may be a different story ("other_date"). Scores are checkpointed in
    `run_folder`, so a restarted run scores only the remaining articles. Use a new `run_folder` for
    each classifier.
    """
    news = warehouse.news
    join_keys = list(RAW_ROW_KEY)
    raw_matches = match_raw_rows(news, raw_news)
    prepared = prepare_articles(
        raw_news.join(raw_matches.select(join_keys).distinct(), join_keys, "left_semi")
    )
    prepared = materialize(prepared.select(*ARTICLE_COLUMNS, "reject_reason"))
    raw_metadata = prepared.select(
        *join_keys, "reject_reason", F.col("news_date").alias("raw_date")
    )
    outcome = (
        F.when(F.isnull("row_no"), "no_text")
        .when(~is_usable(), "unusable")
        .when(F.col("raw_date") != F.col("news_date"), "other_date")
        .otherwise("rescored")
    )
    previous_score = F.col("sentiment_score").alias("previous_score")
    outcomes = materialize(
        salted_join(raw_matches, raw_metadata, join_keys, "left")
        .join(news, "article_id")
        .select("article_id", *join_keys, previous_score, outcome.alias("outcome"))
    )

    eligible = outcomes.filter("outcome = 'rescored'")
    to_score = prepared.join(
        eligible.select(join_keys).distinct(), join_keys, "left_semi"
    )
    scores = score_all_or_raise(to_score, make_classifier, run_folder).select(
        *join_keys, *_SENTIMENT_COLUMNS
    )
    updates = news.drop(*_SENTIMENT_COLUMNS).join(
        salted_join(eligible, scores, join_keys), "article_id"
    )
    warehouse.update_table(NEWS, materialize(updates))
    log.info(
        "articles by outcome: %s", dict(outcomes.groupBy("outcome").count().collect())
    )
    return outcomes.drop(*join_keys)


def stored_news_rescore(
    spark: SparkSession,
    folder: str,
    make_classifier: ClassifierFactory = letter_count_classifier,
) -> DataFrame:
    """Return each stored article's sentiment before and after rescoring its raw text."""
    tables = Tables(spark, folder)
    warehouse = Warehouse.copy_of(tables)
    run_folder = f"{warehouse.folder}/rescoring"
    outcomes = rescore_news(warehouse, tables.raw_news, make_classifier, run_folder)
    return warehouse.news.join(outcomes, "article_id").select(
        "article_id",
        "news_date",
        "region_id",
        "previous_score",
        *_SENTIMENT_COLUMNS,
        "outcome",
    )
