WITH delivered AS (
    SELECT ticker, max(fetched_at) AS last_fetched_at
    FROM (
        SELECT ticker, fetched_at FROM price_bars
        UNION ALL SELECT ticker, fetched_at FROM company_info
        UNION ALL SELECT ticker, fetched_at FROM statement_lines
        UNION ALL SELECT ticker, fetched_at FROM news_entries
    )
    GROUP BY ticker
)
SELECT
    ticker, coalesce(times, 0) AS listings, last_fetched_at,
    CASE WHEN times IS NULL THEN 'unlisted' WHEN last_fetched_at IS NULL THEN 'silent' ELSE 'active' END AS status
FROM (SELECT ticker, count(*) AS times FROM tickers GROUP BY ticker)
FULL JOIN delivered USING (ticker)
