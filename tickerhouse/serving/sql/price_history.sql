-- uses: split_adjusted_prices, company_lookup
SELECT
    ticker, trade_date, company_name, currency, close_price, adj_close,
    CASE WHEN count(*) OVER days >= 50 THEN avg(adj_close) OVER (days ROWS 49 PRECEDING) END AS average_50,
    CASE WHEN count(*) OVER days >= 200 THEN avg(adj_close) OVER (days ROWS 199 PRECEDING) END AS average_200,
    max(adj_close) OVER (days RANGE INTERVAL 364 DAYS PRECEDING) AS high_52w,
    min(adj_close) OVER (days RANGE INTERVAL 364 DAYS PRECEDING) AS low_52w
FROM split_adjusted_prices
LEFT JOIN company_lookup USING (ticker)
WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
