-- uses: melt_statements
SELECT
    *,
    (label IS NULL OR confidence NOT BETWEEN 0 AND 1) IS TRUE AS is_bad,
    CASE
        WHEN count(DISTINCT statement) OVER delivery < 3 THEN 'incomplete'
        WHEN bool_or(year IS NULL) OVER delivery THEN 'bad_period'
        WHEN fetched_at::DATE - max(period_end) FILTER (statement = 'income') OVER delivery > 120 THEN 'stale'
        WHEN bool_or(is_bad) OVER delivery THEN 'rules'
    END AS reason,
    coalesce(reason, 'rules') = 'rules'
        AND NOT bool_or(is_bad) OVER (PARTITION BY ticker, fetched_at, statement) AS is_accepted
FROM melt_statements
WHERE statement IN ('income', 'balance', 'cash')
WINDOW delivery AS (PARTITION BY ticker, fetched_at)
