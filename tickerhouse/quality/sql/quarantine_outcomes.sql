-- uses: quarantined_bars
WITH newest AS (
    SELECT
        ticker, trade_date, max(fetched_at) AS newest,
        (ticker, trade_date, newest) IN (SELECT (ticker, trade_date, fetched_at) FROM quarantined_bars) AS is_bad
    FROM price_bars
    GROUP BY ticker, trade_date
)
SELECT
    ticker, failed_expectation, failed_column,
    count(*) AS quarantined,
    count(*) FILTER (fetched_at = newest) AS still_current,
    count(*) FILTER (fetched_at < newest AND is_bad) AS replaced_bad,
    count(*) FILTER (NOT is_bad) AS healed
FROM quarantined_bars
JOIN newest USING (ticker, trade_date)
GROUP BY ALL
