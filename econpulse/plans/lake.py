"""Validate and prepare raw news rows, and match stored articles to their source rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from econpulse.functions.dates import month_start, parse_day_first
from econpulse.functions.paths import normalize_path, path_in_root, pointer_in_root
from econpulse.functions.text import (
    MAX_MODEL_INPUT_CHARS,
    cut,
    build_model_input,
    normalize_tag,
    normalize_title,
    null_if_empty,
    strip,
)
from econpulse.operators.joins import (
    broadcast_if_small,
    prefilter_keys_by_batch,
    salted_join,
)
from econpulse.operators.relational import drop_incomplete, first_per_key, union_all
from econpulse.schemas import RAW_ROW_KEY, MAX_TITLE_LENGTH
from econpulse.session import materialize
from econpulse.settings import DATA_ROOT, DEFAULT_NEWS_FILE
from econpulse.sources.tables import Tables

RAW_TEXT_COLUMNS = ("title", "tag", "time_text", "content")

_LOOKUP_KEY = ["title_hash", "title_check", "file_path", "day"]
_WILDCARD_DAY = 2**31 - 1


def prepare_articles(
    raw_news: DataFrame, strict: bool = False, max_chars: int = MAX_MODEL_INPUT_CHARS
) -> DataFrame:
    """Add `news_date`, plus `reject_reason` for invalid rows or `model_text` for valid rows.

    With `strict`, a non-empty but invalid date fails the job instead of rejecting the row.
    """
    reject_reason = (
        F.when(null_if_empty("title").isNull(), "no_title")
        .when(null_if_empty("content").isNull(), "no_content")
        .when(null_if_empty("time_text").isNull(), "no_date")
        .when(F.isnull("news_date"), "bad_date")
    )
    model_text = F.when(is_usable(), build_model_input("title", "content", max_chars))
    return (
        raw_news.withColumn("news_date", parse_day_first("time_text", strict))
        .withColumn("reject_reason", reject_reason)
        .withColumn("model_text", model_text)
    )


def is_usable() -> Column:
    """Return a predicate for prepared articles that have a title, content and a valid date."""
    return F.isnull("reject_reason")


def get_usable_articles(raw_news: DataFrame) -> DataFrame:
    return prepare_articles(raw_news).filter(is_usable())


def with_title_key(articles: DataFrame) -> DataFrame:
    return articles.withColumn("title_key", normalize_title("title"))


def get_stored_title_keys(title_keys: DataFrame, batch: DataFrame) -> DataFrame:
    """Return distinct stored `title_key` values, including at least all those also in `batch`."""
    return prefilter_keys_by_batch(title_keys, batch, ["title_key"]).distinct()


def _day_keys_with_wildcard(date_col: Column) -> Column:
    """Return the two `day` join keys for a row: its exact date and a wildcard for any date."""
    return F.array(F.unix_date(date_col), F.lit(_WILDCARD_DAY))


def _with_title_hashes(df: DataFrame, title: Column) -> DataFrame:
    """Strip the title and add two distinct 64-bit hashes, to avoid joining on long strings."""
    hash_cols = {
        "title_hash": F.xxhash64("title"),
        "title_check": F.xxhash64(F.lit(1), "title"),
    }
    return df.withColumn("title", strip(title)).withColumns(hash_cols)


def _build_raw_row_index(raw_news: DataFrame) -> DataFrame:
    """Return the lowest `row_no` for each file, title and day."""
    return (
        _with_title_hashes(raw_news, F.coalesce("title", F.lit("")))
        .withColumn(
            "day", F.explode(_day_keys_with_wildcard(parse_day_first("time_text")))
        )
        .groupBy(_LOOKUP_KEY)
        .agg(F.min("row_no").alias("row_no"))
    )


def _build_lookup_keys(news: DataFrame, default_path: str) -> DataFrame:
    """Generate up to four lookup keys per article. A lower `preference` takes priority."""
    pointer_path = F.nullif(normalize_path("lake_pointer_url"), F.lit(default_path))
    file_keys = F.posexplode(F.array(pointer_path, F.lit(default_path))).alias(
        "file_rank", "file_path"
    )
    day_keys = F.posexplode(_day_keys_with_wildcard(F.col("news_date"))).alias(
        "day_rank", "day"
    )
    preference = F.col("file_rank") * 2 + F.col("day_rank")
    return (
        _with_title_hashes(news, F.col("title"))
        .select("*", file_keys)
        .filter(F.isnotnull("file_path"))
        .select("*", day_keys)
        .select("article_id", preference.alias("preference"), *_LOOKUP_KEY)
    )


def match_raw_rows(
    news: DataFrame,
    raw_news: DataFrame,
    root: str = DATA_ROOT,
    default_path: str = DEFAULT_NEWS_FILE,
) -> DataFrame:
    """Map each stored `article_id` to its raw row's `file_path` and `row_no`, or nulls if unmatched.

    The file referenced by the article's pointer takes priority over the default file, and files
    outside `root` are excluded. Within the first file containing the title, the first row matching
    both title and date is selected, falling back to the first title match. Raw rows are
    deduplicated by lookup key before the join, so recurring headlines do not cause join fan-out.
    """
    raw_row_index = _build_raw_row_index(
        raw_news.filter(pointer_in_root("file_path", root))
    )
    candidates = salted_join(
        _build_lookup_keys(news, default_path), raw_row_index, _LOOKUP_KEY, "left"
    )
    match_struct = F.when(F.isnotnull("row_no"), F.struct("preference", *RAW_ROW_KEY))
    best_matches = candidates.groupBy("article_id").agg(
        F.min(match_struct).alias("best")
    )
    return materialize(
        best_matches.select("article_id", "best.file_path", "best.row_no")
    )


def attach_article_content(
    news: DataFrame,
    raw_news: DataFrame,
    root: str = DATA_ROOT,
    default_path: str = DEFAULT_NEWS_FILE,
) -> DataFrame:
    """Join the raw text columns to the result of `match_raw_rows`.

    The text is joined after matching so that it is shuffled only once.
    """
    text_cols = [F.col(name).alias(f"raw_{name}") for name in RAW_TEXT_COLUMNS]
    matches = match_raw_rows(news, raw_news, root, default_path)
    raw_texts = raw_news.select(*RAW_ROW_KEY, *text_cols)
    return salted_join(matches, raw_texts, RAW_ROW_KEY, "left").select(
        "article_id", *raw_texts.columns
    )


def attach_content_to_small_batch(
    articles: DataFrame, raw_news: DataFrame
) -> DataFrame:
    """Join a small batch of stored articles to their raw rows.

    Raw rows are prefiltered by title hash to avoid shuffling unrelated rows.
    """
    title_hashes = broadcast_if_small(
        articles.select(F.xxhash64(strip("title")).alias("title_hash"))
    )
    title_matches = F.xxhash64(strip(F.coalesce("title", F.lit("")))) == F.col(
        "title_hash"
    )
    content = attach_article_content(
        articles, raw_news.join(title_hashes, title_matches, "left_semi")
    )
    return articles.join(content, "article_id")


def audit_pointers(
    news: DataFrame, raw_news: DataFrame, root: str = DATA_ROOT
) -> DataFrame:
    """Return the normalized path, validation status and article count for each distinct pointer."""
    raw_files = raw_news.select(F.col("file_path").alias("normalized_path")).distinct()
    status = (
        F.when(null_if_empty("lake_pointer_url").isNull(), "missing")
        .when(F.isnull("normalized_path"), "not_absolute")
        .when(~path_in_root("normalized_path", root), "outside_root")
        .when(F.isnull("file_found"), "no_file")
        .otherwise("ok")
    )
    return (
        news.groupBy("lake_pointer_url")
        .agg(F.count("*").alias("article_count"))
        .withColumn("normalized_path", normalize_path("lake_pointer_url"))
        .join(
            raw_files.withColumn("file_found", F.lit(True)), "normalized_path", "left"
        )
        .select(
            "lake_pointer_url",
            "normalized_path",
            status.alias("status"),
            "article_count",
        )
    )


def reconcile_files(
    raw_news: DataFrame, scores: DataFrame, title_keys: DataFrame
) -> DataFrame:
    """Count the total, usable, scored, pending and stored rows in each raw file."""
    prepared_df = materialize(
        prepare_articles(raw_news).select(
            "file_path",
            "article_id",
            is_usable().alias("usable"),
            normalize_title(cut("title", MAX_TITLE_LENGTH)).alias("title_key"),
        )
    )
    usable_df = prepared_df.filter("usable")
    scored_ids = scores.select("article_id").distinct()
    stored_title_keys = get_stored_title_keys(title_keys, usable_df)
    stages = {
        "raw_rows": prepared_df,
        "usable_rows": usable_df,
        "scored_rows": salted_join(usable_df, scored_ids, ["article_id"], "left_semi"),
        "stored_rows": salted_join(
            usable_df, stored_title_keys, ["title_key"], "left_semi"
        ),
    }
    all_stages_df = union_all(
        stage_df.select("file_path", F.lit(name).alias("stage"))
        for name, stage_df in stages.items()
    )
    return (
        all_stages_df.groupBy("file_path")
        .agg(*[F.count_if(F.col("stage") == name).alias(name) for name in stages])
        .withColumn("pending_rows", F.col("usable_rows") - F.col("scored_rows"))
        .select(
            "file_path",
            "raw_rows",
            "usable_rows",
            "scored_rows",
            "pending_rows",
            "stored_rows",
        )
    )


def deduplicate_scores(scores: DataFrame) -> DataFrame:
    """Drop incomplete rows and keep each article's earliest score, breaking ties by lowest score."""
    valid_scores = drop_incomplete(
        scores.select("article_id", "news_date", "sentiment_score")
    )
    return first_per_key(valid_scores, ["article_id"], ["news_date", "sentiment_score"])


def prepared_articles(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Return each raw news row's parsed date and either its classifier input or reject reason."""
    prepared_df = prepare_articles(Tables(spark, folder).raw_news, strict)
    return prepared_df.select(*RAW_ROW_KEY, "news_date", "reject_reason", "model_text")


def article_content_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each stored article's full text in the raw files by pointer, title and date."""
    tables = Tables(spark, folder)
    return attach_article_content(tables.news, tables.raw_news)


def lake_pointer_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each stored pointer is safe and resolves to a file, with its article count."""
    tables = Tables(spark, folder)
    return audit_pointers(tables.news, tables.raw_news)


def lake_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report each raw file's row counts at every stage of warehouse ingestion."""
    tables = Tables(spark, folder)
    return reconcile_files(tables.raw_news, tables.scores, tables.title_keys)


def tag_sentiment_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly sentiment by topic tag.

    Each article is counted once, using the tag from its first tagged raw row.
    """
    tables = Tables(spark, folder)
    tagged_df = drop_incomplete(tables.raw_news, ["article_id", "tag"])
    tags = first_per_key(tagged_df, ["article_id"], RAW_ROW_KEY).select(
        "article_id", "tag"
    )
    return (
        deduplicate_scores(tables.scores)
        .join(tags, "article_id", "left")
        .groupBy(
            month_start("news_date").alias("month_date"),
            normalize_tag("tag").alias("tag"),
        )
        .agg(
            F.count("*").alias("article_count"),
            F.avg("sentiment_score").alias("avg_sentiment"),
        )
    )
