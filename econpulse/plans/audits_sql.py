"""DuckDB reference queries for the coverage and integrity checks."""

from econpulse.plans.features_sql import READINGS_CTE

MACRO_COVERAGE = """
SELECT agency_code, count(*) AS total_rows, min(month_date) AS earliest, max(month_date) AS latest
FROM monthly_macro_indicators JOIN source_agencies USING (agency_id)
GROUP BY agency_id, agency_code
"""

NEWS_COVERAGE = """
SELECT source_name, region_id, count(*) AS total_rows,
       min(news_date) AS earliest, max(news_date) AS latest
FROM daily_news GROUP BY ALL
"""

FETCHED_SERIES_COVERAGE = f"""
WITH {READINGS_CTE}
SELECT agency_code, indicator_code, count(*) AS total_rows,
       count(DISTINCT obs_date) AS distinct_dates, count(*) - count(obs_value) AS missing_values,
       min(obs_date) AS earliest, max(obs_date) AS latest
FROM readings GROUP BY ALL
"""

REVISION_HISTORY = f"""
WITH {READINGS_CTE},
dates AS (
    SELECT agency_code, indicator_code, obs_date,
           nullif(first(obs_value ORDER BY fetched_at DESC, obs_value DESC)
                  - first(obs_value ORDER BY fetched_at, obs_value DESC), 0) AS revision
    FROM readings WHERE obs_value IS NOT NULL GROUP BY ALL
)
SELECT agency_code, indicator_code, count(*) AS valued_dates, count(revision) AS revised_dates,
       avg(revision) AS mean_revision, max(abs(revision)) AS largest_revision
FROM dates GROUP BY ALL
"""

FIRST_ROWS_CHECK = """
WITH observations (row_id, row_date, subject, detail, row_value) AS (
    SELECT record_id, month_date, indicator_code, agency_code, indicator_value
    FROM monthly_macro_indicators
    JOIN source_agencies USING (agency_id) JOIN indicators USING (indicator_id)
),
articles AS (SELECT article_id, news_date, title, sentiment_label, sentiment_score FROM daily_news)
SELECT 'macro_by_id' AS listing, row_number() OVER (ORDER BY row_id) AS position, *
FROM observations QUALIFY position <= 3
UNION ALL SELECT 'macro_by_date', row_number() OVER (ORDER BY row_date, subject, row_id) AS n, *
FROM observations QUALIFY n <= 5
UNION ALL SELECT 'news_by_id', row_number() OVER (ORDER BY article_id) AS n, *
FROM articles QUALIFY n <= 3
UNION ALL SELECT 'news_by_date', row_number() OVER (ORDER BY news_date, article_id) AS n, *
FROM articles QUALIFY n <= 5
"""

UNIQUE_KEY_VIOLATIONS = "\nUNION ALL ".join(
    f"""SELECT '{name}' AS key_name, concat({", '|', ".join(key)}) AS key_value,
               count(*) AS row_count
        FROM {table} GROUP BY {", ".join(key)} HAVING count(*) > 1"""
    for name, table, key in [
        (
            "observation",
            "series_observations",
            ["agency_code", "indicator_code", "obs_date"],
        ),
        ("score", "article_scores", ["article_id"]),
        (
            "monthly_value",
            "monthly_macro_indicators",
            ["month_date", "agency_id", "indicator_id"],
        ),
        ("valuation", "assets", ["asset_name", "as_of_date"]),
        ("username", "app_users", ["lower(rtrim(username, ' '))"]),
        ("email", "app_users", ["email"]),
        ("grant", "user_access", ["user_id", "role_name", "company_id", "region_id"]),
    ]
)

_REGION_IDS = "SELECT region_id FROM source_regions"
_COMPANY_IDS = "SELECT company_id FROM companies"
_AGENCY_IDS = "SELECT agency_id FROM source_agencies"
_INDICATOR_IDS = "SELECT indicator_id FROM indicators"

REFERENCE_VIOLATIONS = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {id_col} AS row_id, '{column}' AS column_name,
               {column}::VARCHAR AS missing_value
        FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN ({parent_keys})"""
    for table, id_col, column, parent_keys in [
        ("source_agencies", "agency_id", "region_id", _REGION_IDS),
        ("monthly_macro_indicators", "record_id", "agency_id", _AGENCY_IDS),
        ("monthly_macro_indicators", "record_id", "indicator_id", _INDICATOR_IDS),
        ("daily_news", "article_id", "region_id", _REGION_IDS),
        ("assets", "asset_id", "region_id", _REGION_IDS),
        ("assets", "asset_id", "company_id", _COMPANY_IDS),
        ("user_access", "access_id", "user_id", "SELECT user_id FROM app_users"),
        ("user_access", "access_id", "role_name", "'admin', 'general', 'company'"),
        ("user_access", "access_id", "company_id", _COMPANY_IDS),
        ("user_access", "access_id", "region_id", _REGION_IDS),
    ]
)

COLUMN_RULE_VIOLATIONS = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, #1 AS row_id, '{column}' AS column_name,
               '{rule}' AS rule_name
        FROM {table} WHERE {predicate.format(column)}"""
    for table, column, rule, predicate in [
        ("article_scores", "news_date", "required", "{} IS NULL"),
        ("article_scores", "title", "required", "{} IS NULL"),
        ("article_scores", "title", "length", "length({}) > 500"),
        ("article_scores", "sentiment_label", "length", "length({}) > 50"),
        ("article_scores", "sentiment_score", "range", "abs({}) > 1"),
        ("daily_news", "title", "length", "length({}) > 500"),
        ("daily_news", "sentiment_label", "length", "length({}) > 50"),
        ("daily_news", "source_name", "length", "length({}) > 100"),
        ("daily_news", "lake_pointer_url", "length", "length({}) > 500"),
        ("daily_news", "sentiment_score", "range", "abs({}) > 1"),
        ("source_regions", "region_code", "length", "length({}) > 10"),
        ("source_regions", "region_name", "length", "length({}) > 100"),
        (
            "source_regions",
            "region_type",
            "allowed_value",
            "{} NOT IN ('country', 'continent')",
        ),
        ("assets", "asset_name", "length", "length({}) > 200"),
        ("assets", "asset_class", "length", "length({}) > 100"),
        ("assets", "currency_code", "length", "length({}) > 3"),
        ("assets", "notes", "length", "length({}) > 500"),
        ("app_users", "username", "length", "length({}) > 100"),
        ("app_users", "email", "length", "length({}) > 255"),
    ]
)
