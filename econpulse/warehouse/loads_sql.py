"""DuckDB SQL equivalents of the warehouse jobs."""

from econpulse.functions.text_sql import title_key
from econpulse.plans.features_sql import MONTHLY_VALUES_CTE, READINGS_CTE
from econpulse.plans.views_sql import MONTHLY_LONG_VIEW, MONTHLY_REGION_WIDE_VIEW

UNKNOWN_SERIES_CODES = f"""
WITH {READINGS_CTE}
SELECT agency_code, agency_code IN (SELECT agency_code FROM source_agencies) AS agency_known,
       list_sort(list_distinct(list(unknown_code))) AS unknown_indicators, count(*) AS blocked_rows
FROM (SELECT *, CASE WHEN indicator_code NOT IN (SELECT indicator_code FROM indicators)
                     THEN indicator_code END AS unknown_code FROM readings)
GROUP BY agency_code
HAVING count(unknown_code) > 0 OR agency_code NOT IN (SELECT agency_code FROM source_agencies)
"""

_OBSERVATIONS_CTES = f"""{MONTHLY_VALUES_CTE},
incoming AS (
    SELECT month_date, agency_id, indicator_id, month_value AS indicator_value
    FROM monthly JOIN source_agencies USING (agency_code) JOIN indicators USING (indicator_code)
    WHERE agency_code NOT IN (
        SELECT agency_code FROM readings ANTI JOIN indicators USING (indicator_code))
),
inserted AS (
    SELECT (SELECT coalesce(max(record_id), 0) FROM monthly_macro_indicators)
               + row_number() OVER (ORDER BY agency_id, indicator_id, month_date) AS record_id, *
    FROM incoming ANTI JOIN monthly_macro_indicators USING (month_date, agency_id, indicator_id)
)"""

MACRO_SERIES_LOAD = f"""
WITH {_OBSERVATIONS_CTES}
SELECT *, false AS is_new FROM monthly_macro_indicators UNION ALL SELECT *, true FROM inserted
"""

MACRO_REVISION_UPSERT = f"""
WITH {_OBSERVATIONS_CTES}
SELECT record_id, month_date, agency_id, indicator_id,
       coalesce(incoming.indicator_value, kept.indicator_value) AS indicator_value,
       kept.indicator_value AS previous_value,
       CASE WHEN incoming.indicator_value IS NULL OR incoming.indicator_value = kept.indicator_value
            THEN 'unchanged' ELSE 'updated' END AS merge_action
FROM monthly_macro_indicators kept LEFT JOIN incoming USING (month_date, agency_id, indicator_id)
UNION ALL SELECT *, NULL, 'inserted' FROM inserted
"""

STORED_HEADLINES_CTE = f"""
stored_headlines AS (SELECT {title_key("title")} AS title_key, news_date FROM daily_news)"""

INCOMING_ARTICLES_CTES = f"""{STORED_HEADLINES_CTE},
offered AS (
    SELECT {title_key("substr(title, 1, 500)")} AS title_key, news_date,
           substr(title, 1, 500) AS title, sentiment_score,
           substr(sentiment_label, 1, 50) AS sentiment_label
    FROM article_scores WHERE news_date IS NOT NULL AND title IS NOT NULL
)"""

MAX_ARTICLE_ID = "(SELECT coalesce(max(article_id), 0) FROM daily_news)"
US_REGION_ID = (
    "(SELECT coalesce(min(region_id), 1) FROM source_regions WHERE region_code = 'US')"
)

SCORED_NEWS_LOAD = f"""
WITH {INCOMING_ARTICLES_CTES}
SELECT {MAX_ARTICLE_ID} + row_number() OVER (
           ORDER BY news_date, title, sentiment_score NULLS FIRST, sentiment_label NULLS FIRST
       ) AS article_id,
       news_date, title, 'kaggle' AS source_name, {US_REGION_ID} AS region_id, sentiment_score,
       sentiment_label, '/lake/data/raw/news/main_feed.csv' AS lake_pointer_url
FROM offered ANTI JOIN stored_headlines USING (title_key)
"""

HEADLINE_SKIP_AUDIT = f"""
WITH {INCOMING_ARTICLES_CTES}
SELECT title_key, stored_rows, skipped_rows, count(*) AS lost_rows,
       min(news_date) AS first_lost, max(news_date) AS last_lost
FROM offered ANTI JOIN stored_headlines USING (title_key, news_date)
JOIN (SELECT title_key, count(*) AS stored_rows FROM stored_headlines GROUP BY ALL)
    USING (title_key)
JOIN (SELECT title_key, count(*) AS skipped_rows FROM offered GROUP BY ALL) USING (title_key)
GROUP BY ALL
"""

LOAD_DRY_RUN_REPORT = f"""
WITH {_OBSERVATIONS_CTES}, {INCOMING_ARTICLES_CTES},
counts (table_name, input_rows, inserted_rows, stored_rows) AS (
    SELECT 'monthly_macro_indicators', (SELECT count(*) FROM incoming),
           (SELECT count(*) FROM inserted), (SELECT count(*) FROM monthly_macro_indicators)
    UNION ALL
    SELECT 'daily_news', (SELECT count(*) FROM offered),
           (SELECT count(*) FROM offered ANTI JOIN stored_headlines USING (title_key)),
           (SELECT count(*) FROM daily_news)
)
SELECT table_name, input_rows, input_rows - inserted_rows AS skipped_rows, inserted_rows,
       stored_rows + inserted_rows AS total_rows
FROM counts
"""

FULL_REFRESH = f"""
WITH all_observations AS ({MACRO_SERIES_LOAD}),
all_articles AS (SELECT * FROM daily_news UNION ALL ({SCORED_NEWS_LOAD}))
SELECT * FROM (
    WITH monthly_macro_indicators AS (SELECT * FROM all_observations),
    daily_news AS (SELECT * FROM all_articles)
    SELECT * FROM ({MONTHLY_REGION_WIDE_VIEW})
)
"""

DELETE_USERS_CASCADE = """
SELECT * FROM (
    SELECT 'app_users' AS table_name, user_id AS row_id, user_id FROM app_users
    UNION ALL SELECT 'user_access', access_id, user_id FROM user_access
)
WHERE user_id NOT IN (
    SELECT user_id FROM app_users WHERE NOT is_active AND updated_at < DATE '2023-01-01')
"""

WAREHOUSE_BOOTSTRAP = """
SELECT 'core' AS namespace, 'source_regions' AS table_name,
       count(*) + 7 - count(DISTINCT region_code)
           FILTER (region_code IN ('US', 'EU', 'IT', 'GLB', 'APAC', 'ME', 'LATAM')) AS row_count
FROM source_regions
UNION ALL SELECT 'core', 'source_agencies',
       count(*) + 2 - count(DISTINCT agency_code) FILTER (agency_code IN ('FRED', 'EUROSTAT'))
FROM source_agencies
UNION ALL SELECT 'core', 'indicators',
       count(*) + 4 - count(DISTINCT indicator_code)
           FILTER (indicator_code IN ('CPIAUCSL', 'UNRATE', 'FEDFUNDS', 'INDPRO'))
FROM indicators
UNION ALL SELECT 'core', 'monthly_macro_indicators', count(*) FROM monthly_macro_indicators
UNION ALL SELECT 'core', 'daily_news', count(*) FROM daily_news
UNION ALL SELECT 'core', 'assets', count(*) FROM assets
UNION ALL SELECT 'auth', 'roles', 3
UNION ALL SELECT 'auth', 'app_users', count(*) FROM app_users
UNION ALL SELECT 'auth', 'companies', count(*) FROM companies
UNION ALL SELECT 'auth', 'user_access', count(*) FROM user_access
"""


def _view_totals_sql(stage: int) -> str:
    """Build the query for the five views' control totals after the first `stage` changes."""
    macro_table = "merged" if stage >= 1 else "main.monthly_macro_indicators"
    news_table = "extended" if stage >= 2 else "main.daily_news"
    users_table = "remaining" if stage >= 3 else "main.app_users"
    sentiment_total = "sum(abs(avg_monthly_sentiment))"
    return f"""
SELECT {stage} AS stage, * FROM (
    WITH monthly_macro_indicators AS (FROM {macro_table}), daily_news AS (FROM {news_table})
    SELECT 'long' AS view_name, count(*) AS row_count, sum(abs(indicator_value)) AS value_total,
           {sentiment_total} AS sentiment_total FROM ({MONTHLY_LONG_VIEW})
    UNION ALL SELECT 'wide', count(*), sum(abs(cpi_value)), {sentiment_total}
              FROM ({MONTHLY_REGION_WIDE_VIEW})
    UNION ALL SELECT 'permissions', count(*), NULL, NULL
              FROM user_access JOIN {users_table} USING (user_id)
    UNION ALL SELECT unnest(['access_summary', 'login']), count(*), NULL, NULL FROM {users_table}
)"""


LIVE_WAREHOUSE_VIEWS = f"""
WITH merged AS ({MACRO_REVISION_UPSERT}),
extended AS (FROM daily_news UNION ALL ({SCORED_NEWS_LOAD})),
remaining AS (FROM app_users WHERE is_active OR updated_at >= DATE '2023-01-01')
{" UNION ALL ".join(map(_view_totals_sql, range(4)))}
"""
