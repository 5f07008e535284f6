"""DuckDB SQL for the raw news file reports."""

from econpulse.functions.text_sql import (
    clean_text_sql,
    parse_day_first_date_sql,
    normalized_path,
    strip_sql,
    title_key,
)

PREPARED_CTE = f"""
prepared AS (
    SELECT *, {parse_day_first_date_sql("time_text")} AS news_date,
           CASE WHEN coalesce(title, '') = '' THEN 'no_title'
                WHEN coalesce(content, '') = '' THEN 'no_content'
                WHEN coalesce(time_text, '') = '' THEN 'no_date'
                WHEN news_date IS NULL THEN 'bad_date' END AS reject_reason,
           CASE WHEN reject_reason IS NULL
                THEN substr({clean_text_sql("title")} || '. ' || {clean_text_sql("content")}, 1, 512)
           END AS model_text
    FROM raw_news
)"""

PREPARED_ARTICLES = f"""
WITH {PREPARED_CTE} SELECT file_path, row_no, news_date, reject_reason, model_text FROM prepared
"""

ARTICLE_CONTENT_LOOKUP = f"""
WITH stored AS (
    SELECT article_id, news_date, {strip_sql("title")} AS headline,
           {normalized_path("lake_pointer_url")} AS own_file
    FROM daily_news
),
readable AS (
    SELECT * EXCLUDE (article_id), {strip_sql("coalesce(title, '')")} AS headline,
           {parse_day_first_date_sql("time_text")} AS raw_date
    FROM raw_news WHERE starts_with(file_path || '/', '/lake/data/')
),
chosen AS (
    SELECT * FROM stored JOIN readable USING (headline)
    WHERE file_path IN (own_file, '/lake/data/raw/news/main_feed.csv')
    QUALIFY row_number() OVER (
        PARTITION BY article_id
        ORDER BY file_path IS DISTINCT FROM own_file, raw_date IS DISTINCT FROM news_date, row_no
    ) = 1
)
SELECT article_id, file_path, row_no, title AS raw_title, tag AS raw_tag,
       time_text AS raw_time_text, content AS raw_content
FROM stored LEFT JOIN chosen USING (article_id)
"""

LAKE_POINTER_AUDIT = f"""
SELECT lake_pointer_url, normalized_path,
       CASE WHEN coalesce(lake_pointer_url, '') = '' THEN 'missing'
            WHEN NOT starts_with(lake_pointer_url, '/') THEN 'not_absolute'
            WHEN NOT starts_with(normalized_path || '/', '/lake/data/') THEN 'outside_root'
            WHEN normalized_path NOT IN (SELECT file_path FROM raw_news) THEN 'no_file'
            ELSE 'ok' END AS status,
       article_count
FROM (SELECT lake_pointer_url, {normalized_path("lake_pointer_url")} AS normalized_path,
             count(*) AS article_count
      FROM daily_news GROUP BY ALL)
"""

LAKE_RECONCILIATION = f"""
WITH {PREPARED_CTE},
stages AS (
    SELECT file_path, reject_reason IS NULL AS usable,
           coalesce(article_id IN (SELECT article_id FROM article_scores), false) AS scored,
           {title_key("substr(title, 1, 500)")} IN (SELECT {title_key("title")} FROM daily_news)
               AS in_warehouse
    FROM prepared
)
SELECT file_path, count(*) AS raw_rows, count(*) FILTER (usable) AS usable_rows,
       count(*) FILTER (usable AND scored) AS scored_rows,
       count(*) FILTER (usable AND NOT scored) AS pending_rows,
       count(*) FILTER (usable AND in_warehouse) AS stored_rows
FROM stages GROUP BY file_path
"""

TAG_SENTIMENT_MONTHLY = f"""
WITH scores AS (
    SELECT DISTINCT ON (article_id) * FROM article_scores
    WHERE news_date IS NOT NULL AND sentiment_score IS NOT NULL
    ORDER BY article_id, news_date, sentiment_score
),
tags AS (
    SELECT DISTINCT ON (article_id) article_id, nullif(lower({strip_sql("tag")}), '') AS topic
    FROM raw_news WHERE tag IS NOT NULL ORDER BY article_id, file_path, row_no
)
SELECT date_trunc('month', news_date)::DATE AS month_date, topic AS tag,
       count(*) AS article_count, avg(sentiment_score) AS avg_sentiment
FROM scores LEFT JOIN tags USING (article_id) GROUP BY ALL
"""
