"""DuckDB reference queries for the final output of the streaming jobs."""

from econpulse.plans.features_sql import MONTHLY_VALUES_CTE
from econpulse.plans.views_sql import MONTHLY_REGION_WIDE_VIEW
from econpulse.scoring.runs_sql import SCORED_ARTICLES
from econpulse.warehouse.loads_sql import INCOMING_ARTICLES_CTES

STREAM_NEWS_SCORING = SCORED_ARTICLES

STREAM_WIDE_VIEW = MONTHLY_REGION_WIDE_VIEW

STREAM_MONTHLY_SERIES = f"WITH {MONTHLY_VALUES_CTE} SELECT * FROM monthly"

# Assumes a single batch. Otherwise each headline's row comes from the first batch that contains it.
STREAM_NEWS_LOAD = f"""
WITH {INCOMING_ARTICLES_CTES}
SELECT DISTINCT ON (title_key) * FROM offered ANTI JOIN stored_headlines USING (title_key)
ORDER BY title_key, news_date, title, sentiment_score NULLS FIRST, sentiment_label NULLS FIRST
"""

STREAM_SERIES_LATEST = """
WITH daily AS (
    SELECT agency_code, indicator_code, obs_date,
           first(obs_value ORDER BY fetched_at DESC, obs_value DESC) AS value
    FROM series_observations WHERE NOT isnan(obs_value) GROUP BY ALL
)
SELECT agency_code, indicator_code, obs_date AS latest_date, value AS latest_value,
       lead(obs_date) OVER newest AS previous_date, lead(value) OVER newest AS previous_value,
       value - lead(value) OVER newest AS value_change
FROM daily WINDOW newest AS (PARTITION BY agency_code, indicator_code ORDER BY obs_date DESC)
QUALIFY row_number() OVER newest = 1
"""

STREAM_MONTHLY_SENTIMENT = """
SELECT date_trunc('month', news_date)::DATE AS month_date, region_id, count(*) AS article_count,
       count(sentiment_score) AS scored_count, avg(sentiment_score) AS avg_monthly_sentiment
FROM daily_news GROUP BY ALL
"""
