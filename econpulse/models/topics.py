"""Unsupervised news topic modelling by clustering the articles' TF-IDF vectors."""

import math

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from econpulse.functions.dates import month_start
from econpulse.functions.text import words
from econpulse.models import ConvergenceCriteria, count_training_examples
from econpulse.models.text import NUM_HASH_BUCKETS
from econpulse.operators.joins import allow_skew_split
from econpulse.operators.relational import first_per_key, top_n_per_group
from econpulse.plans.lake import deduplicate_scores, get_usable_articles
from econpulse.schemas import RAW_ROW_KEY
from econpulse.session import materialize
from econpulse.sources.tables import Tables

NUM_TOPICS = 20
TOP_WORDS_PER_TOPIC = 6

# Target number of words per clustering task. Their vectors take about 60 MB of memory.
WORDS_PER_TASK = 4_000_000


def deduplicate_articles(raw_news: DataFrame) -> DataFrame:
    """Return the usable articles, deduplicated by `article_id`, with their distinct `words`."""
    fallback_key = F.when(F.isnull("article_id"), F.struct(*RAW_ROW_KEY))
    articles = get_usable_articles(raw_news).withColumn("row_without_id", fallback_key)
    text = F.concat_ws(" ", "title", "content")
    return first_per_key(
        articles, ["article_id", "row_without_id"], RAW_ROW_KEY
    ).select(
        *RAW_ROW_KEY,
        "article_id",
        "news_date",
        F.array_distinct(words(text)).alias("words"),
    )


def _repartition_if_oversized(articles: DataFrame) -> DataFrame:
    """Repartition materialized articles if any partition exceeds `WORDS_PER_TASK` words.

    K-means caches each partition as one block and reads it on every iteration. Spark sizes
    partitions by compressed bytes, which are a poor proxy for the size of the vectors.
    """
    entry_count = F.sum(F.size("words") + 1).alias("entries")
    partition_sizes = articles.groupBy(F.spark_partition_id()).agg(entry_count)
    total_size, max_size = partition_sizes.agg(
        F.sum("entries"), F.max("entries")
    ).first()
    if max_size <= WORDS_PER_TASK:
        return articles
    num_partitions = max(
        math.ceil(total_size / WORDS_PER_TASK), articles.rdd.getNumPartitions()
    )
    # Initial centroids are sampled by position, so row order must be deterministic after a shuffle.
    row_hash = F.xxhash64(*articles.columns)
    return articles.repartition(num_partitions, row_hash).sortWithinPartitions(row_hash)


def _top_words_per_topic(clustered_df: DataFrame, size: int) -> DataFrame:
    """Return each topic's top words by total TF-IDF weight, ranked over the full vocabulary."""
    topic_words = clustered_df.select("theme_id", F.explode("words").alias("word"))
    doc_frequency = F.sum("count").over(Window.partitionBy("word"))
    weight = F.col("count") * F.log((size + 1) / (doc_frequency + 1))
    weighted_df = (
        topic_words.groupBy("theme_id", "word").count().withColumn("weight", weight)
    )
    top_words = top_n_per_group(
        weighted_df, ["theme_id"], [F.desc("weight"), "word"], TOP_WORDS_PER_TOPIC
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("position", "word")))
    return top_words.groupBy("theme_id").agg(
        F.array_join(sorted_words.word, " ").alias("theme_words")
    )


def assign_topics(
    articles: DataFrame,
    themes: int = NUM_TOPICS,
    until: ConvergenceCriteria = ConvergenceCriteria(tolerance=0.005),
) -> DataFrame:
    """Replace `words` with a 1-based `theme_id` and that topic's top words, `theme_words`.

    There is no vocabulary cutoff: every word is hashed and weighted by inverse document frequency.
    """
    articles = materialize(articles)
    num_articles = count_training_examples(articles)
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="present",
            numFeatures=NUM_HASH_BUCKETS,
            binary=True,
        ),
        IDF(inputCol="present", outputCol="weighted"),
        VectorAssembler(inputCols=["weighted", "faint"], outputCol="features"),
    ]
    # Add a small constant feature, since cosine distance is undefined for an all-zero vector.
    padded_df = articles.withColumn("faint", F.lit(1e-3))
    tfidf_df = (
        Pipeline(stages=stages)
        .fit(padded_df)
        .transform(_repartition_if_oversized(padded_df))
    )
    vectors = materialize(tfidf_df.select(*articles.columns, "features"))
    model = KMeans(
        k=themes,
        distanceMeasure="cosine",
        maxIter=until.max_steps,
        tol=until.tolerance,
        seed=0,
    ).fit(vectors)
    until.check("topic model", model.summary.numIter)
    topic_id = (F.col("prediction") + 1).alias("theme_id")
    clustered_df = model.transform(vectors).select(*articles.columns, topic_id)
    top_words = F.broadcast(_top_words_per_topic(clustered_df, num_articles))
    return (
        clustered_df.drop("words")
        .join(top_words, "theme_id", "left")
        .fillna({"theme_words": ""})
    )


def news_topic_model(
    spark: SparkSession, folder: str, themes: int = NUM_TOPICS
) -> DataFrame:
    """Return each topic's monthly share of articles and their mean cached sentiment."""
    tables = Tables(spark, folder)
    month_total = F.sum("article_count").over(Window.partitionBy("month_date"))
    return (
        assign_topics(deduplicate_articles(tables.raw_news), themes)
        .join(
            allow_skew_split(deduplicate_scores(tables.scores).drop("news_date")),
            "article_id",
            "left",
        )
        .groupBy(
            month_start("news_date").alias("month_date"), "theme_id", "theme_words"
        )
        .agg(
            F.count("*").alias("article_count"),
            F.count("sentiment_score").alias("scored_count"),
            F.avg("sentiment_score").alias("avg_sentiment"),
        )
        .withColumn("share", F.col("article_count") / month_total)
    )
