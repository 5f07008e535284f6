"""DuckDB SQL for the asset valuation reports."""

from econpulse.plans.studies_sql import build_inflation_cte

COMPANY_ASSET_EXPOSURE = """
SELECT company_id, company_name, asset_class, currency_code, count(*) AS holding_count,
       count(*) - count(market_value) AS unvalued_count,
       sum(market_value)::DECIMAL(28, 2) AS total_value, max(as_of_date) AS latest_date
FROM (
    SELECT DISTINCT ON (company_id, asset_name) * FROM assets WHERE as_of_date <= DATE '2023-12-31'
    ORDER BY company_id, asset_name, as_of_date DESC, created_at DESC, asset_id DESC
) JOIN companies USING (company_id)
GROUP BY ALL
"""

ASSET_INFLATION_IMPACT = f"""
WITH {build_inflation_cte(12)},
regional AS (SELECT region_id, month_date, avg(rate) AS inflation_yoy FROM inflation GROUP BY ALL)
SELECT asset_id, company_id, asset_class, market_value, month_date AS inflation_month,
       inflation_yoy, market_value::DOUBLE / (1 + inflation_yoy / 100) AS real_value
FROM assets ASOF LEFT JOIN regional
  ON regional.region_id = assets.region_id AND as_of_date >= month_date
"""
