WITH present AS (SELECT DISTINCT ticker, trade_date FROM price_bars),
steps AS (
    SELECT ticker, trade_date AS until, lag(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS since
    FROM present
)
SELECT ticker, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS missing_days
FROM steps
JOIN (SELECT DISTINCT trade_date FROM price_bars) ON trade_date > since AND trade_date < until
GROUP BY ticker, until
