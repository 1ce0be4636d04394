-- uses: judged_bars
SELECT
    ticker, fetched_at, trade_date,
    broken || CASE WHEN is_inconsistent THEN ['ohlc_consistency'] ELSE [] END AS failed_rules
FROM judged_bars
WHERE failed_rules <> []
