"""DuckDB SQL for the dashboard reports, using the default period and regions."""

from econpulse.plans.views_sql import MONTHLY_REGION_WIDE_VIEW

PERIOD_FILTER = "BETWEEN DATE '2015-03-15' AND DATE '2022-09-20'"

FEED_CTE = f"""
feed AS (
    SELECT row_number() OVER (ORDER BY news_date DESC, article_id) AS position, daily_news.*
    FROM daily_news JOIN source_regions USING (region_id)
    WHERE region_type = 'country' AND news_date {PERIOD_FILTER}
)"""

DASHBOARD_MONTHLY = f"""
SELECT row_number() OVER (ORDER BY month_date, region_name, region_id) AS position, *
FROM ({MONTHLY_REGION_WIDE_VIEW})
WHERE region_type = 'country' AND month_date {PERIOD_FILTER}
"""

DASHBOARD_INDICATOR_SERIES = f"""
SELECT field, month_date, region_id, region_name, max(indicator_value) AS point_value
FROM monthly_macro_indicators
JOIN source_agencies USING (agency_id)
JOIN source_regions USING (region_id)
JOIN indicators USING (indicator_id)
JOIN (VALUES ('CPIAUCSL', 'cpi_value'), ('UNRATE', 'unemployment_rate'),
             ('FEDFUNDS', 'fed_funds_rate'), ('INDPRO', 'industrial_production_value')
) fields (indicator_code, field) USING (indicator_code)
WHERE region_type = 'country' AND indicator_value IS NOT NULL AND month_date {PERIOD_FILTER}
GROUP BY ALL
"""

DASHBOARD_SENTIMENT_TREND = f"""
WITH {FEED_CTE}
SELECT date_trunc('month', news_date)::DATE AS month_date, region_id, region_name,
       avg(sentiment_score) AS sentiment_score
FROM feed JOIN source_regions USING (region_id) GROUP BY ALL
"""

NEWS_FEED = f"""
WITH {FEED_CTE}
SELECT position, (position + 19) // 20 AS page, * EXCLUDE (position) FROM feed
"""

NEWS_FEED_PAGE = f"""
WITH {FEED_CTE}
SELECT position, article_id, strftime(news_date, '%d %b %Y') AS date_label, title,
       coalesce(nullif(source_name, ''), chr(8212)) AS source_label,
       coalesce(nullif(sentiment_label, ''), chr(8212))
           || coalesce(printf(' (%.3f)', sentiment_score), '') AS sentiment_text,
       count(*) OVER () AS total_rows, (count(*) OVER () + 19) // 20 AS total_pages
FROM feed QUALIFY position BETWEEN 41 AND 60
"""
