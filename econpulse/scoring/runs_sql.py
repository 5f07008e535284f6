"""DuckDB SQL equivalents of the scoring runs, using the letter-count classifier."""

from econpulse.functions.text_sql import title_key
from econpulse.plans.lake_sql import ARTICLE_CONTENT_LOOKUP, PREPARED_CTE
from econpulse.warehouse.loads_sql import (
    MAX_ARTICLE_ID,
    STORED_HEADLINES_CTE,
    US_REGION_ID,
)

SCORED_ARTICLES = f"""
WITH {PREPARED_CTE},
counted AS (
    SELECT *, len(regexp_extract_all(model_text, 'e')) % 32 AS p,
           len(regexp_extract_all(model_text, 't')) % 32 AS n
    FROM prepared WHERE reject_reason IS NULL
)
SELECT file_path, row_no, article_id, news_date, title, (p - n) / 64 AS sentiment_score,
       CASE greatest(p, n, 64 - p - n) WHEN p THEN 'positive' WHEN n THEN 'negative'
            ELSE 'neutral' END AS sentiment_label
FROM counted
"""

NEWS_SCORING_RUN = f"""
SELECT * REPLACE (coalesce(
    article_id,
    (SELECT coalesce(max(article_id), 0) FROM raw_news)
        + row_number() OVER (PARTITION BY article_id ORDER BY news_date, file_path, row_no)
) AS article_id)
FROM ({SCORED_ARTICLES})
"""

RAW_NEWS_TO_WAREHOUSE = f"""
WITH {STORED_HEADLINES_CTE}
SELECT {MAX_ARTICLE_ID} + row_number() OVER (ORDER BY news_date, file_path, row_no) AS article_id,
       news_date, substr(title, 1, 500) AS title, 'kaggle' AS source_name,
       {US_REGION_ID} AS region_id, sentiment_score, sentiment_label,
       substr(file_path, 1, 500) AS lake_pointer_url
FROM ({SCORED_ARTICLES})
WHERE {title_key("substr(title, 1, 500)")} NOT IN (SELECT title_key FROM stored_headlines)
"""

STORED_NEWS_RESCORE = f"""
SELECT article_id, news_date, region_id, sentiment_score AS previous_score,
       if(outcome = 'rescored', new_score, sentiment_score) AS sentiment_score,
       if(outcome = 'rescored', new_label, sentiment_label) AS sentiment_label, outcome
FROM (
    SELECT news.*, scored.sentiment_score AS new_score, scored.sentiment_label AS new_label,
           CASE WHEN row_no IS NULL THEN 'no_text' WHEN scored.news_date IS NULL THEN 'unusable'
                WHEN scored.news_date <> news.news_date THEN 'other_date'
                ELSE 'rescored' END AS outcome
    FROM daily_news news JOIN ({ARTICLE_CONTENT_LOOKUP}) USING (article_id)
    LEFT JOIN ({SCORED_ARTICLES}) scored USING (file_path, row_no)
)
"""
