SELECT o.month_date, o.record_id AS macro_record_id,
       a.agency_id, a.agency_code, a.agency_name,
       r.region_id, r.region_code, r.region_name, r.region_type,
       i.indicator_id, i.indicator_code, i.indicator_name, i.unit,
       n.avg_monthly_sentiment, o.indicator_value,
       o.indicator_value - o.value_before AS indicator_mom
FROM (
    SELECT *, lag(indicator_value) OVER series AS value_before
    FROM {core}.monthly_macro_indicators
    WINDOW series AS (PARTITION BY agency_id, indicator_id ORDER BY month_date, record_id)
) o
JOIN {core}.indicators i USING (indicator_id)
JOIN {core}.source_agencies a USING (agency_id)
JOIN {core}.source_regions r USING (region_id)
JOIN (
    SELECT trunc(news_date, 'month') AS month_date, region_id,
           avg(sentiment_score) AS avg_monthly_sentiment
    FROM {core}.daily_news
    GROUP BY ALL
) n USING (month_date, region_id)
