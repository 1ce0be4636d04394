SELECT
    ticker,
    max(trade_date) FILTER (fetched_at < '2026-03-20') AS last_saved_date,
    CASE
        WHEN last_saved_date IS NULL THEN 'backfill'
        WHEN last_saved_date >= '2026-03-19' THEN 'up_to_date'
        ELSE 'incremental'
    END AS action,
    CASE action WHEN 'backfill' THEN DATE '2024-03-20' WHEN 'incremental' THEN last_saved_date + 1 END AS start_date
FROM tickers
LEFT JOIN price_bars USING (ticker)
GROUP BY ticker
