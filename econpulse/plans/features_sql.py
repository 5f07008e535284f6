"""DuckDB SQL for the monthly panels, features and research dataset."""

READINGS_CTE = """
readings AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(obs_value) THEN obs_value END AS obs_value),
           date_trunc('month', obs_date)::DATE AS month_date
    FROM series_observations WHERE obs_date BETWEEN DATE '2007-01-01' AND DATE '2023-12-31'
)"""

MONTHLY_VALUES_CTE = f"""{READINGS_CTE},
monthly AS (
    SELECT agency_code, indicator_code, month_date, obs_date, obs_value AS month_value
    FROM readings WHERE obs_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY agency_code, indicator_code, month_date
                               ORDER BY obs_date DESC, fetched_at DESC, obs_value DESC) = 1
)"""

_CALENDAR_EXPR = (
    "unnest(generate_series(min(month_date), max(month_date), INTERVAL 1 MONTH))::DATE"
)

_PANEL_CTE = f"""{MONTHLY_VALUES_CTE},
panel AS (
    SELECT agency_code, month_date,
           max(month_value) FILTER (indicator_code = 'CPIAUCSL') AS cpi,
           max(month_value) FILTER (indicator_code = 'UNRATE') AS unemployment_rate,
           max(month_value) FILTER (indicator_code = 'FEDFUNDS') AS fed_funds_rate,
           max(month_value) FILTER (indicator_code = 'INDPRO') AS industrial_production
    FROM monthly GROUP BY ALL
)"""

_SENTIMENT_VOLUME_QUERY = """
SELECT date_trunc('month', news_date)::DATE AS month_date,
       avg(sentiment_score) AS news_sentiment, count(sentiment_score) AS article_count
FROM article_scores WHERE news_date IS NOT NULL GROUP BY ALL
"""

_SUMMARY_AGGREGATES = """count(*) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2,
       quantile_cont(value, 0.75) AS q3, max(value) AS max_value"""

MONTHLY_SERIES_PANEL = f"""
WITH {_PANEL_CTE},
calendar AS (
    SELECT agency_code, {_CALENDAR_EXPR} AS month_date FROM readings
    WHERE indicator_code IN ('CPIAUCSL', 'UNRATE', 'FEDFUNDS', 'INDPRO') GROUP BY agency_code
)
SELECT * FROM calendar LEFT JOIN panel USING (agency_code, month_date)
"""

SERIES_PERCENT_CHANGE = f"""
WITH {MONTHLY_VALUES_CTE},
calendar AS (
    SELECT agency_code, indicator_code, {_CALENDAR_EXPR} AS month_date
    FROM monthly GROUP BY agency_code, indicator_code
),
filled AS (
    SELECT calendar.*, monthly.month_value AS filled_value,
           CASE WHEN monthly.month_date = calendar.month_date THEN monthly.month_value END
               AS month_value
    FROM calendar ASOF JOIN monthly USING (agency_code, indicator_code, month_date)
)
SELECT agency_code, indicator_code, month_date, month_value,
       (month_value / nullif(lag(month_value, 1) OVER series, 0) - 1) * 100 AS mom_pct,
       (month_value / nullif(lag(month_value, 12) OVER series, 0) - 1) * 100 AS yoy_pct,
       filled_value,
       (filled_value / nullif(lag(filled_value, 1) OVER series, 0) - 1) * 100 AS mom_pct_filled,
       (filled_value / nullif(lag(filled_value, 12) OVER series, 0) - 1) * 100 AS yoy_pct_filled
FROM filled WINDOW series AS (PARTITION BY agency_code, indicator_code ORDER BY month_date)
"""

MACRO_FEATURE_TABLE = f"""
WITH {_PANEL_CTE}
SELECT * FROM (
    SELECT p.*, (p.cpi / nullif(m.cpi, 0) - 1) * 100 AS inflation_mom,
           (p.cpi / nullif(y.cpi, 0) - 1) * 100 AS inflation_yoy,
           (p.industrial_production / nullif(m.industrial_production, 0) - 1) * 100 AS ip_mom
    FROM panel p
    JOIN panel m ON m.agency_code = p.agency_code AND m.month_date = p.month_date - INTERVAL 1 MONTH
    JOIN panel y ON y.agency_code = p.agency_code AND y.month_date = p.month_date - INTERVAL 1 YEAR
) WHERE COLUMNS(*) IS NOT NULL
"""

_FEATURE_VALUES = f"""({MACRO_FEATURE_TABLE})
UNPIVOT (value FOR feature IN (cpi, unemployment_rate, fed_funds_rate, industrial_production,
                               inflation_mom, inflation_yoy, ip_mom))"""

FEATURE_SUMMARY_STATISTICS = f"""
SELECT agency_code, feature, {_SUMMARY_AGGREGATES} FROM {_FEATURE_VALUES} GROUP BY ALL
"""

POOLED_FEATURE_STATISTICS = (
    f"SELECT feature, {_SUMMARY_AGGREGATES} FROM {_FEATURE_VALUES} GROUP BY ALL"
)

FEATURE_SIGN_SPELLS = f"""
WITH signed AS (
    SELECT agency_code, feature AS measure, month_date, value,
           CASE WHEN value >= 0 THEN 'non_negative' ELSE 'negative' END AS value_sign
    FROM {_FEATURE_VALUES} WHERE feature IN ('inflation_yoy', 'ip_mom')
),
marked AS (
    SELECT *, CASE WHEN lag(value_sign) OVER series = value_sign
                    AND lag(month_date) OVER series = month_date - INTERVAL 1 MONTH
                   THEN NULL ELSE month_date END AS opens
    FROM signed WINDOW series AS (PARTITION BY agency_code, measure ORDER BY month_date)
)
SELECT agency_code, measure, first_month, max(month_date) AS last_month, value_sign,
       count(*) AS month_count, avg(value) AS mean_value
FROM (SELECT *, max(opens) OVER (PARTITION BY agency_code, measure ORDER BY month_date)
                    AS first_month FROM marked)
GROUP BY ALL
"""

MONTHLY_SENTIMENT_VOLUME = f"""
SELECT *, CASE WHEN news_sentiment >= 0 THEN 'non_negative'
               WHEN news_sentiment < 0 THEN 'negative' END AS sentiment_sign
FROM ({_SENTIMENT_VOLUME_QUERY})
"""

RESEARCH_DATASET_EXPORT = f"""
SELECT * FROM ({MACRO_FEATURE_TABLE}) LEFT JOIN ({_SENTIMENT_VOLUME_QUERY}) USING (month_date)
WHERE month_date <= DATE '2023-07-01'
"""

SENTIMENT_COVERAGE = f"""
SELECT agency_code, feature_months, count(news_sentiment) AS months_with_sentiment,
       count(month_date) - count(news_sentiment) AS months_without_sentiment,
       min(month_date) AS first_month, max(month_date) AS last_month
FROM (SELECT agency_code, count(*) AS feature_months FROM ({MACRO_FEATURE_TABLE}) GROUP BY ALL)
LEFT JOIN ({RESEARCH_DATASET_EXPORT}) USING (agency_code)
GROUP BY ALL
"""
