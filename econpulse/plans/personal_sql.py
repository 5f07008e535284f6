"""DuckDB SQL equivalents of the per-user dashboard queries."""

from econpulse.plans.dashboard_sql import PERIOD_FILTER
from econpulse.plans.lake_sql import ARTICLE_CONTENT_LOOKUP
from econpulse.plans.scopes_sql import ACCESSIBLE_ASSETS, ALLOWED_REGIONS
from econpulse.plans.views_sql import MONTHLY_REGION_WIDE_VIEW

USER_LATEST_INDICATORS = f"""
SELECT user_id, region_id, month_date, avg_monthly_sentiment, cpi_value, unemployment_rate,
       fed_funds_rate, industrial_production_value
FROM ({ALLOWED_REGIONS}) JOIN (
    SELECT DISTINCT ON (region_id) * FROM ({MONTHLY_REGION_WIDE_VIEW})
    WHERE month_date BETWEEN DATE '2007-01-01' AND DATE '2024-07-01'
    ORDER BY region_id, month_date DESC
) USING (region_id)
"""

USER_DASHBOARD_REQUEST = f"""
WITH asking AS (
    SELECT user_id FROM app_users LEFT JOIN user_access USING (user_id) WHERE is_active
    GROUP BY user_id ORDER BY count(access_id) DESC, user_id LIMIT 1
),
seen AS (SELECT region_id, region_name FROM ({ALLOWED_REGIONS}) SEMI JOIN asking USING (user_id)),
feed AS (SELECT * FROM daily_news JOIN seen USING (region_id) WHERE news_date {PERIOD_FILTER}),
items AS (
    SELECT 'monthly' AS section, region_id AS item_id, month_date AS item_date,
           region_name AS item_name, avg_monthly_sentiment AS sentiment, cpi_value,
           unemployment_rate, fed_funds_rate, industrial_production_value,
           row_number() OVER (ORDER BY month_date, region_name, region_id) AS position
    FROM ({MONTHLY_REGION_WIDE_VIEW}) SEMI JOIN seen USING (region_id) WHERE month_date {PERIOD_FILTER}
    UNION ALL BY NAME
    SELECT 'trend' AS section, *,
           row_number() OVER (ORDER BY item_date, item_name, item_id) AS position
    FROM (SELECT region_id AS item_id, date_trunc('month', news_date)::DATE AS item_date,
                 region_name AS item_name, avg(sentiment_score) AS sentiment FROM feed GROUP BY ALL)
    UNION ALL BY NAME
    SELECT 'news' AS section, article_id AS item_id, news_date AS item_date, title AS item_name,
           sentiment_score AS sentiment, raw_content,
           row_number() OVER (ORDER BY news_date DESC, article_id) AS position
    FROM feed JOIN ({ARTICLE_CONTENT_LOOKUP}) USING (article_id)
    UNION ALL BY NAME
    SELECT 'asset' AS section, asset_id AS item_id, as_of_date AS item_date,
           asset_name AS item_name, market_value, position
    FROM ({ACCESSIBLE_ASSETS}) SEMI JOIN asking USING (user_id)
)
SELECT (FROM asking) AS user_id, section, position,
       count(*) OVER (PARTITION BY section) AS section_rows, * EXCLUDE (section, position)
FROM items WHERE 'monthly' IN (SELECT section FROM items)
QUALIFY section <> 'news' OR position BETWEEN 21 AND 40
"""
