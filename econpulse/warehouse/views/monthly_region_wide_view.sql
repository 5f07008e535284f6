SELECT month_date, region_id, region_code, region_name, region_type, avg_monthly_sentiment,
       cpi_value, cpi_mom,
       unemployment_rate_value AS unemployment_rate, unemployment_rate_mom,
       fed_funds_rate_value AS fed_funds_rate, fed_funds_rate_mom,
       industrial_production_value, industrial_production_mom
FROM (
    SELECT * FROM (
        SELECT month_date, region_id, indicator_code, indicator_value, value_before
        FROM (
            SELECT *, lag(indicator_value) OVER series AS value_before
            FROM {core}.monthly_macro_indicators
            WINDOW series AS (PARTITION BY agency_id, indicator_id ORDER BY month_date, record_id)
        )
        JOIN {core}.indicators USING (indicator_id)
        JOIN {core}.source_agencies USING (agency_id)
    )
    PIVOT (
        max(indicator_value) AS value, max(indicator_value - value_before) AS mom
        FOR indicator_code IN (
            'CPIAUCSL' AS cpi,
            'UNRATE' AS unemployment_rate,
            'FEDFUNDS' AS fed_funds_rate,
            'INDPRO' AS industrial_production
        )
    )
)
LEFT JOIN (
    SELECT trunc(news_date, 'month') AS month_date, region_id,
           avg(sentiment_score) AS avg_monthly_sentiment
    FROM {core}.daily_news
    GROUP BY ALL
) USING (month_date, region_id)
JOIN {core}.source_regions USING (region_id)
