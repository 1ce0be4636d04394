-- uses: judged_cells
WITH without_cells AS (
    SELECT ticker, fetched_at, 'incomplete' AS reason
    FROM statement_lines
    ANTI JOIN judged_cells USING (ticker, fetched_at)
)
SELECT
    ticker, fetched_at,
    CASE WHEN reason IS NULL THEN 'successful' WHEN reason IN ('stale', 'rules') THEN 'quarantined' ELSE 'failed' END
        AS status,
    reason,
    count(DISTINCT statement) FILTER (is_accepted) AS statements_landed,
    count(*) FILTER (is_accepted) AS cells_landed
FROM (SELECT * FROM judged_cells UNION ALL BY NAME SELECT * FROM without_cells)
WHERE ticker IN (SELECT ticker FROM tickers)
GROUP BY ALL
