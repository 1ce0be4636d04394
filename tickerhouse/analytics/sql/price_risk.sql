-- uses: split_adjusted_prices
WITH days AS (
    SELECT
        ticker,
        ln(gross_return) AS own,
        avg(own) OVER (PARTITION BY trade_date) AS market,
        adj_close / max(adj_close) OVER (PARTITION BY ticker ORDER BY trade_date) AS of_peak
    FROM split_adjusted_prices
)
SELECT
    ticker,
    count(own) AS return_days,
    stddev_samp(own) * sqrt(252) AS volatility,
    min(of_peak) AS worst_peak_ratio,
    CASE
        WHEN return_days >= 20 AND count(DISTINCT market) FILTER (own IS NOT NULL) > 1 THEN regr_slope(own, market)
    END AS beta
FROM days
GROUP BY ticker
