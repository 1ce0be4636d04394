-- uses: company_lookup, health_score, land_prices, stage_news
WITH listings AS (SELECT ticker, arg_max_null(exchange, fetched_at) AS exchange_code FROM company_info GROUP BY ALL),
closes AS (
    SELECT DISTINCT ON (ticker) ticker, trade_date, close FROM land_prices WHERE close IS NOT NULL
    ORDER BY trade_date DESC
)
SELECT
    ticker, company_name, coalesce(exchange_name, exchange_code) AS exchange_name, currency, current_price,
    trailing_pe, revenue, trailing_eps, total_score, health_label, trade_date AS last_trade_date,
    close AS last_close, count(published_at) AS articles, max(published_at) AS last_published_at
FROM company_lookup
JOIN health_score USING (ticker)
JOIN listings USING (ticker)
LEFT JOIN exchange_names USING (exchange_code)
LEFT JOIN closes USING (ticker)
LEFT JOIN stage_news USING (ticker)
GROUP BY ALL
