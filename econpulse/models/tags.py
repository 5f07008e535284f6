"""Topic tag prediction for untagged articles, using complement naive Bayes (Rennie et al., 2003).

Tags are free text, so their cardinality is unbounded. The model is a DataFrame with one row per
tag. Scoring cogroups bounded shards of articles with bounded blocks of model rows.
"""

import logging
import math
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from econpulse.functions.text import normalize_tag
from econpulse.models import count_training_examples
from econpulse.models.text import (
    CLASSIFIER_HOLDOUT_START,
    NUM_HASH_BUCKETS,
    tokenize_article,
    compute_accuracy,
)
from econpulse.plans.lake import get_usable_articles
from econpulse.schemas import RAW_ROW_KEY
from econpulse.session import repartition_to_cores, materialize
from econpulse.sources.tables import Tables

log = logging.getLogger(__name__)

# Approximate number of articles and tags that one task scores against each other.
ARTICLES_PER_SHARD = 50_000
TAGS_PER_BLOCK = 256


def train_tag_model(examples: DataFrame) -> DataFrame:
    """Fit complement naive Bayes and return one row of weights per `given_tag`.

    `evidence` holds the weight of each hash bucket seen with the tag, and `per_word` is a base
    weight applied to every word. A tag scores high when a word is rare under all other tags, which
    avoids bias toward frequent tags. Terms that are constant across tags are omitted.
    """
    counts = examples.select("given_tag", F.explode("buckets").alias("bucket"))
    counts = materialize(counts.groupBy("given_tag", "bucket").count())
    totals = F.broadcast(
        counts.groupBy("bucket").agg((F.sum("count") + 1).alias("total"))
    )
    smoothed_word_count = (
        counts.agg(F.sum("count")).first()[0] or 0
    ) + NUM_HASH_BUCKETS
    bucket_weight = -F.log1p(-F.col("count") / F.col("total"))
    tags = (
        counts.join(totals, "bucket")
        .groupBy(F.col("given_tag").alias("tag"))
        .agg(
            F.collect_list(F.struct("bucket", bucket_weight.alias("evidence"))).alias(
                "seen"
            ),
            F.log1p(-F.sum("count") / smoothed_word_count).alias("per_word"),
        )
    )
    return materialize(tags.select("tag", "seen.bucket", "seen.evidence", "per_word"))


def _predict_block_tags(articles: pa.Table, tags: pa.Table) -> pa.Table:
    tags = tags.sort_by("tag")
    weights = np.tile(tags["per_word"].to_numpy(), (NUM_HASH_BUCKETS, 1))
    for tag_index, (buckets, bucket_weights) in enumerate(
        zip(tags["bucket"], tags["evidence"])
    ):
        weights[
            buckets.values.to_numpy(), tag_index
        ] += bucket_weights.values.to_numpy()
    articles = articles if len(tags) else articles[:0]
    best_indices = []
    costs = []
    for buckets in articles["buckets"]:
        scores = weights[buckets.values.to_numpy()].sum(axis=0)
        best_indices.append(scores.argmax())
        costs.append(-scores.max())
    return (
        articles.drop_columns(["buckets", "share", "block"])
        .append_column("cost", pa.array(costs, pa.float64()))
        .append_column("tag", tags["tag"].take(pa.array(best_indices, pa.int64())))
    )


def predict_tags(model: DataFrame, articles: DataFrame) -> DataFrame:
    """Replace `buckets` with the most likely tag, breaking ties by tag name."""
    base_df = articles.drop("buckets")
    num_blocks = math.ceil(count_training_examples(model) / TAGS_PER_BLOCK)
    num_shards = math.ceil(articles.count() / ARTICLES_PER_SHARD) or 1
    shard_id = F.pmod(F.hash(*base_df.columns), num_shards)
    block_id = F.pmod(F.hash("tag"), num_blocks)
    all_shard_ids, all_block_ids = (
        F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (num_shards, num_blocks)
    )
    articles = articles.select(
        "*", shard_id.alias("share"), all_block_ids.alias("block")
    )
    tags = model.select("*", all_shard_ids.alias("share"), block_id.alias("block"))
    cogrouped = articles.groupBy("share", "block").cogroup(
        tags.groupBy("share", "block")
    )
    candidates = cogrouped.applyInArrow(
        _predict_block_tags, f"{base_df.schema.toDDL()}, cost double, tag string"
    )
    return candidates.groupBy(base_df.columns).agg(
        F.min(F.struct("cost", "tag")).tag.alias("predicted_tag")
    )


def news_tag_model(
    spark: SparkSession, folder: str, checked_from: date = CLASSIFIER_HOLDOUT_START
) -> DataFrame:
    """Train on tagged articles before `checked_from` and predict a tag for all remaining ones."""
    usable_df = get_usable_articles(
        repartition_to_cores(Tables(spark, folder).raw_news, *RAW_ROW_KEY)
    )
    buckets = F.transform(
        tokenize_article(), lambda word: F.pmod(F.hash(word), NUM_HASH_BUCKETS)
    )
    is_training = normalize_tag("tag").isNotNull() & (F.col("news_date") < checked_from)
    articles = materialize(
        usable_df.select(
            *RAW_ROW_KEY,
            normalize_tag("tag").alias("given_tag"),
            F.array_distinct(buckets).alias("buckets"),
            is_training.alias("training"),
        )
    )
    model = train_tag_model(articles.filter("training"))
    predictions = materialize(
        predict_tags(model, articles.filter("NOT training").drop("training"))
    )
    accuracy = compute_accuracy(predictions, "given_tag", "predicted_tag")
    log.info("tag model: accuracy %s from %s on", accuracy, checked_from)
    return predictions
