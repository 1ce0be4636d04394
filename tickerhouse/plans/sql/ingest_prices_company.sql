-- uses: judged_bars, quarantined_snapshots
WITH fetches AS (
    SELECT
        ticker, fetched_at, count(trade_date) AS bars, bool_or(is_stale) AS is_stale,
        bool_or(broken <> [] OR is_inconsistent) AS bad_bars, count(failed_column) > 0 AS bad_snapshot
    FROM (SELECT ticker, fetched_at FROM price_bars UNION SELECT ticker, fetched_at FROM company_info)
    LEFT JOIN judged_bars USING (ticker, fetched_at)
    LEFT JOIN quarantined_snapshots USING (ticker, fetched_at)
    WHERE ticker IN (SELECT ticker FROM tickers)
    GROUP BY ticker, fetched_at
),
reasoned AS (
    SELECT *, CASE
        WHEN sum(bars) OVER (PARTITION BY ticker ORDER BY fetched_at) = 0 THEN 'no_history'
        WHEN is_stale THEN 'stale'
        WHEN bad_bars THEN 'price_rules'
        WHEN bad_snapshot THEN 'company_rules'
    END AS reason
    FROM fetches
)
SELECT
    ticker, fetched_at, bars,
    CASE WHEN reason IS NULL THEN 'successful' WHEN reason = 'no_history' THEN 'failed' ELSE 'quarantined' END
        AS status,
    reason
FROM reasoned
