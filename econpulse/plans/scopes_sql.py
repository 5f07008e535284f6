"""DuckDB SQL equivalents of the visibility queries, checking every user against every row."""

from econpulse.plans.dashboard_sql import PERIOD_FILTER

ALLOWED_REGIONS = """
WITH viewers AS (
    SELECT user_id, list(region_id) AS named,
           CASE WHEN bool_or(role_name = 'admin' AND region_id IS NULL) THEN 'admin'
                WHEN count(region_id) > 0 THEN 'grant' ELSE 'unscoped' END AS basis
    FROM app_users LEFT JOIN user_access USING (user_id) WHERE is_active GROUP BY user_id
)
SELECT user_id, region_id, region_name, basis
FROM viewers JOIN source_regions ON basis <> 'grant' OR list_contains(named, region_id)
"""

USER_REGION_MENU = f"""
WITH seen AS ({ALLOWED_REGIONS}),
choices AS (
    SELECT user_id, 'Global' AS choice, region_id FROM seen
    UNION ALL SELECT user_id, region_name, region_id FROM seen WHERE region_name <> 'Global'
)
SELECT user_id, choice,
       row_number() OVER (PARTITION BY user_id ORDER BY choice <> 'Global', choice) AS position,
       list(region_id ORDER BY region_id) AS region_ids
FROM choices GROUP BY user_id, choice
"""

USER_DASHBOARD_TOTALS = f"""
SELECT user_id, count(DISTINCT seen.region_id) AS region_count,
       count(article_id) AS article_count,
       greatest((count(article_id) + 19) // 20, 1) AS page_count,
       avg(sentiment_score) AS avg_sentiment, max(news_date) AS newest_date
FROM app_users LEFT JOIN ({ALLOWED_REGIONS}) seen USING (user_id)
LEFT JOIN daily_news ON daily_news.region_id = seen.region_id AND news_date {PERIOD_FILTER}
WHERE is_active GROUP BY user_id
"""

USER_FIRST_FEED_PAGE = f"""
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY news_date DESC, article_id) AS position,
       article_id, news_date, title, region_id, sentiment_score
FROM ({ALLOWED_REGIONS}) JOIN daily_news USING (region_id)
WHERE news_date BETWEEN DATE '2007-01-01' AND DATE '2024-07-01'
QUALIFY position <= 20
"""

ACCESSIBLE_ASSETS = """
WITH admin_grants AS (SELECT * FROM user_access WHERE role_name = 'admin'),
visible AS (
    SELECT user_id, asset_id FROM admin_grants JOIN assets ON admin_grants.region_id IS NULL
    UNION SELECT user_id, asset_id FROM admin_grants JOIN assets USING (region_id)
    UNION SELECT user_id, asset_id FROM user_access JOIN assets USING (company_id)
          WHERE role_name = 'company' AND user_id NOT IN (SELECT user_id FROM admin_grants)
)
SELECT user_id, row_number() OVER newest_first AS position, asset_id, asset_name, asset_class,
       region_name, company_name, market_value, currency_code, as_of_date, notes
FROM visible JOIN app_users USING (user_id) JOIN assets USING (asset_id)
LEFT JOIN source_regions USING (region_id) LEFT JOIN companies USING (company_id)
WHERE is_active
WINDOW newest_first AS (PARTITION BY user_id ORDER BY as_of_date DESC, asset_name, asset_id)
"""
