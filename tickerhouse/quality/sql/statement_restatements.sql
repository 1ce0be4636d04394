-- uses: melt_statements
WITH reported AS (
    SELECT DISTINCT ON (ticker, statement, label, period, fetched_at) *
    FROM melt_statements
    WHERE label IS NOT NULL AND period IS NOT NULL
    ORDER BY confidence DESC NULLS LAST, value DESC
)
SELECT
    ticker, statement, label, period, fetched_at,
    lag(fetched_at) OVER figure AS previous_fetched_at, lag(value) OVER figure AS old_value, value AS new_value
FROM reported
WINDOW figure AS (PARTITION BY ticker, statement, label, period ORDER BY fetched_at)
QUALIFY old_value <> new_value
