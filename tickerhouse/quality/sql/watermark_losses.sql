-- uses: bars_by_span, line_items_by_span, articles_by_span
WITH builds AS (
    SELECT
        'stg_stock_prices' AS table_name, span, ticker, to_json(trade_date) AS row_key, epoch(trade_date) AS mark,
        to_json((open, high, low, close, volume, dividends, stock_splits)) AS content
    FROM bars_by_span
    UNION ALL
    SELECT
        'stg_financials', span, ticker, json_array(fiscal_year, statement, label), fiscal_year,
        json_array(section, confidence_score, value, ingestion_year)
    FROM line_items_by_span
    UNION ALL
    SELECT
        'stg_news', span, ticker, json_array(article_id), epoch(published_at),
        json_array(headline, source_link, published_at, source_name, summary)
    FROM articles_by_span
),
early AS (SELECT * FROM builds WHERE span = 'early')
SELECT
    table_name, ticker,
    count(*) FILTER (early.content IS NULL) AS missing_rows,
    count(*) FILTER (early.content <> builds.content) AS outdated_rows
FROM builds
JOIN (SELECT table_name, max(mark) AS watermark FROM early GROUP BY ALL) USING (table_name)
LEFT JOIN early USING (table_name, ticker, row_key)
WHERE builds.span = 'all' AND builds.mark <= watermark
GROUP BY ALL
HAVING missing_rows + outdated_rows > 0
