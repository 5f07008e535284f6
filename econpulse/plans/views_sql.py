"""DuckDB SQL equivalents of the monthly views."""

CHANGES_CTE = """
changes AS (
    SELECT *, lag(month_date) OVER series AS previous_month,
           indicator_value - lag(indicator_value) OVER series AS indicator_mom
    FROM monthly_macro_indicators
    WINDOW series AS (PARTITION BY agency_id, indicator_id ORDER BY month_date, record_id)
)"""

SENTIMENT_CTE = """
sentiment AS (
    SELECT date_trunc('month', news_date)::DATE AS month_date, region_id,
           avg(sentiment_score) AS avg_monthly_sentiment
    FROM daily_news GROUP BY ALL
)"""

_ENRICHED_CHANGES_JOIN = """changes
JOIN source_agencies USING (agency_id)
JOIN source_regions USING (region_id)
JOIN indicators USING (indicator_id)"""

MONTHLY_REGION_WIDE_VIEW = f"""
WITH {CHANGES_CTE}, {SENTIMENT_CTE}
SELECT month_date, region_id, region_code, region_name, region_type, avg_monthly_sentiment,
       max(indicator_value) FILTER (indicator_code = 'CPIAUCSL') AS cpi_value,
       max(indicator_mom) FILTER (indicator_code = 'CPIAUCSL') AS cpi_mom,
       max(indicator_value) FILTER (indicator_code = 'UNRATE') AS unemployment_rate,
       max(indicator_mom) FILTER (indicator_code = 'UNRATE') AS unemployment_rate_mom,
       max(indicator_value) FILTER (indicator_code = 'FEDFUNDS') AS fed_funds_rate,
       max(indicator_mom) FILTER (indicator_code = 'FEDFUNDS') AS fed_funds_rate_mom,
       max(indicator_value) FILTER (indicator_code = 'INDPRO') AS industrial_production_value,
       max(indicator_mom) FILTER (indicator_code = 'INDPRO') AS industrial_production_mom
FROM {_ENRICHED_CHANGES_JOIN}
LEFT JOIN sentiment USING (month_date, region_id)
GROUP BY ALL
"""

MONTHLY_LONG_VIEW = f"""
WITH {CHANGES_CTE}, {SENTIMENT_CTE}
SELECT month_date, record_id AS macro_record_id, agency_id, agency_code, agency_name,
       region_id, region_code, region_name, region_type, indicator_id, indicator_code,
       indicator_name, unit, avg_monthly_sentiment, indicator_value, indicator_mom
FROM {_ENRICHED_CHANGES_JOIN}
JOIN sentiment USING (month_date, region_id)
"""

ENRICHED_OBSERVATIONS = f"""
WITH {CHANGES_CTE}
SELECT record_id, month_date, agency_code, agency_name, region_code, region_name, indicator_code,
       indicator_name, unit, indicator_value, previous_month, indicator_mom
FROM {_ENRICHED_CHANGES_JOIN}
"""

SERIES_GAP_REPORT = f"""
WITH {CHANGES_CTE}
SELECT agency_id, indicator_id, previous_month, month_date,
       (date_diff('month', previous_month, month_date) - 1)::INT AS missing_months,
       indicator_mom AS bridged_change
FROM changes WHERE missing_months > 0
"""
