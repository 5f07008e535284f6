"""DuckDB SQL for the only exact profile. Approximate profiles are tested against error bounds."""

SENTIMENT_LABEL_ROLLUP = """
SELECT (3 - grouping(region_id) - grouping(news_year) - grouping(source_name))::INT AS depth,
       region_id, news_year, source_name, count(*) AS article_count,
       count(*) FILTER (sentiment_label = 'positive') AS positive_count,
       count(*) FILTER (sentiment_label = 'negative') AS negative_count,
       count(*) FILTER (sentiment_label = 'neutral') AS neutral_count,
       avg(sentiment_score) AS avg_sentiment
FROM (SELECT *, year(news_date)::INT AS news_year FROM daily_news)
GROUP BY ROLLUP (region_id, news_year, source_name) HAVING count(*) > 0
"""
