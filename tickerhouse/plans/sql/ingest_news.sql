-- uses: judged_entries
WITH polls AS (
    SELECT ticker, fetched_at, count(*) AS entries, max(publish_day) AS newest_day, CASE
        WHEN newest_day IS NULL THEN 'undated'
        WHEN bool_or(is_stale) THEN 'stale'
        WHEN bool_or(title IS NULL OR published_at IS NULL OR repeats_link) THEN 'rules'
    END AS reason
    FROM judged_entries
    WHERE ticker IN (SELECT ticker FROM tickers)
    GROUP BY ticker, fetched_at
)
SELECT
    * EXCLUDE (reason),
    CASE WHEN reason IS NULL THEN 'successful' WHEN reason = 'undated' THEN 'failed' ELSE 'quarantined' END AS status,
    reason
FROM polls
