-- uses: melt_statements, timed_entries
SELECT
    source, ticker, fetched_at,
    max(day) AS newest_date,
    (fetched_at::DATE - newest_date)::INT AS age_days,
    age_days > CASE source WHEN 'financials' THEN 120 ELSE 3 END AS is_stale
FROM (
    SELECT 'stock_prices' AS source, ticker, fetched_at, trade_date AS day FROM price_bars
    UNION ALL SELECT 'news', ticker, fetched_at, publish_day FROM timed_entries
    UNION ALL SELECT 'financials', ticker, fetched_at, period_end FROM melt_statements WHERE statement = 'income'
    UNION ALL SELECT 'financials', ticker, fetched_at, NULL FROM statement_lines
)
GROUP BY source, ticker, fetched_at
