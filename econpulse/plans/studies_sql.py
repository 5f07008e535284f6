"""DuckDB SQL equivalents of the sentiment and indicator analyses."""

from econpulse.plans.views_sql import CHANGES_CTE, SENTIMENT_CTE

REPORTED_CTE = """
reported AS (
    SELECT agency_id, agency_code, region_id, indicator_code, month_date, indicator_value
    FROM monthly_macro_indicators
    JOIN source_agencies USING (agency_id) JOIN indicators USING (indicator_id)
    WHERE indicator_value IS NOT NULL
)"""


def build_inflation_cte(months: int) -> str:
    return f"""{REPORTED_CTE},
prices AS (SELECT * FROM reported WHERE indicator_code = 'CPIAUCSL' AND indicator_value > 0),
inflation AS (
    SELECT p.agency_id, p.region_id, p.month_date,
           (p.indicator_value / base.indicator_value - 1) * 100 AS rate
    FROM prices p JOIN prices base
      ON base.agency_id = p.agency_id AND base.month_date = p.month_date - INTERVAL {months} MONTH
)"""


ROLLING_SENTIMENT = """
SELECT DISTINCT region_id, news_date,
       count(*) OVER one_day AS day_count, avg(sentiment_score) OVER one_day AS day_sentiment,
       count(*) OVER thirty_days AS trailing_count,
       avg(sentiment_score) OVER thirty_days AS trailing_sentiment
FROM daily_news WHERE region_id IS NOT NULL AND sentiment_score IS NOT NULL
WINDOW one_day AS (PARTITION BY region_id, news_date),
       thirty_days AS (PARTITION BY region_id ORDER BY news_date
                       RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)
"""

RATE_CHANGE_EVENT_STUDY = f"""
WITH {CHANGES_CTE},
moves AS (
    SELECT agency_id, month_date, region_id, indicator_mom AS rate_change,
           CASE WHEN indicator_mom > 0 THEN 'hike' ELSE 'cut' END AS direction
    FROM changes JOIN source_agencies USING (agency_id) JOIN indicators USING (indicator_id)
    WHERE indicator_code = 'FEDFUNDS' AND abs(indicator_mom) >= 0.125
)
SELECT moves.*,
       count(sentiment_score) FILTER (news_date < month_date) AS before_count,
       avg(sentiment_score) FILTER (news_date < month_date) AS before_sentiment,
       count(sentiment_score) FILTER (news_date >= month_date) AS after_count,
       avg(sentiment_score) FILTER (news_date >= month_date) AS after_sentiment
FROM moves LEFT JOIN daily_news news
  ON news.region_id = moves.region_id AND news_date BETWEEN month_date - 30 AND month_date + 29
GROUP BY ALL
"""

SENTIMENT_INDICATOR_LEAD_LAG = f"""
WITH {CHANGES_CTE}, {SENTIMENT_CTE},
leads AS (
    SELECT *, unnest(generate_series(-6, 6))::INT AS lead_months
    FROM changes JOIN source_agencies USING (agency_id) WHERE indicator_mom IS NOT NULL
)
SELECT agency_id, indicator_id, lead_months, count(*) AS pair_count,
       CASE WHEN stddev_samp(indicator_mom) >= 1e-9 AND stddev_samp(avg_monthly_sentiment) >= 1e-9
            THEN corr(indicator_mom, avg_monthly_sentiment) END AS correlation
FROM leads JOIN sentiment
  ON sentiment.region_id = leads.region_id
 AND sentiment.month_date = leads.month_date - to_months(lead_months)
WHERE avg_monthly_sentiment IS NOT NULL
GROUP BY agency_id, indicator_id, lead_months HAVING count(*) >= 12
"""

# This version derives the coefficients from partial correlations and R-squared from the residuals.
INFLATION_SENTIMENT_REGRESSION = f"""
WITH {build_inflation_cte(1)}, {SENTIMENT_CTE},
samples AS (
    SELECT this.agency_id, this.rate AS x, avg_monthly_sentiment AS z, later.rate AS y
    FROM inflation this JOIN sentiment USING (region_id, month_date)
    JOIN inflation later
      ON later.agency_id = this.agency_id AND later.month_date = this.month_date + INTERVAL 1 MONTH
    WHERE avg_monthly_sentiment IS NOT NULL
),
fits AS (
    SELECT agency_id, count(*) AS sample_count, 1 - corr(x, z) ^ 2 AS independence,
           (corr(y, x) - corr(y, z) * corr(x, z)) / independence * stddev(y) / stddev(x) AS b,
           (corr(y, z) - corr(y, x) * corr(x, z)) / independence * stddev(y) / stddev(z) AS c,
           avg(y) - b * avg(x) - c * avg(z) AS a, avg(y) AS mean_y
    FROM samples GROUP BY agency_id
    HAVING count(*) >= 24 AND least(stddev(x), stddev(z), stddev(y)) > 1e-6
       AND abs(corr(x, z)) < 0.999
)
SELECT agency_id, sample_count, a AS intercept, b AS inflation_coef, c AS sentiment_coef,
       1 - sum((y - a - b * x - c * z) ^ 2) / sum((y - mean_y) ^ 2) AS r_squared
FROM fits JOIN samples USING (agency_id) GROUP BY agency_id, sample_count, a, b, c
"""

NEWS_WITH_LATEST_INDICATORS = f"""
WITH {REPORTED_CTE},
regional AS (
    SELECT region_id, indicator_code, month_date, max(indicator_value) AS value
    FROM reported GROUP BY ALL
),
questions AS (
    SELECT *, unnest(['CPIAUCSL', 'UNRATE', 'FEDFUNDS', 'INDPRO']) AS code FROM daily_news
)
SELECT article_id, news_date, questions.region_id, sentiment_score,
       max(value) FILTER (code = 'CPIAUCSL') AS cpi_value,
       max(value) FILTER (code = 'UNRATE') AS unemployment_rate,
       max(value) FILTER (code = 'FEDFUNDS') AS fed_funds_rate,
       max(value) FILTER (code = 'INDPRO') AS industrial_production_value
FROM questions ASOF LEFT JOIN regional
  ON regional.region_id = questions.region_id AND indicator_code = code
 AND date_trunc('month', news_date)::DATE > month_date
GROUP BY ALL
"""

AGENCY_DISAGREEMENT = f"""
WITH {REPORTED_CTE}
SELECT month_date, region_id, indicator_code, count(*) AS agency_count,
       min(indicator_value) AS min_value, median(indicator_value) AS median_value,
       max(indicator_value) AS max_value,
       first(agency_code ORDER BY indicator_value DESC, agency_code) AS max_agency_code
FROM reported GROUP BY ALL HAVING min_value < max_value
"""
