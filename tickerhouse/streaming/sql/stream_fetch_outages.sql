-- uses: logged_fetches
SELECT
    ticker, source, min(fetched_at) AS started_at, max(fetched_at) AS last_failed_at,
    count(*) AS failed_fetches, arg_max_null(next_fetched_at, fetched_at) AS recovered_at
FROM (
    SELECT *, lead(fetched_at) OVER feed AS next_fetched_at, sum(succeeded::INT) OVER feed AS successes
    FROM logged_fetches
    WINDOW feed AS (PARTITION BY ticker, source ORDER BY fetched_at)
)
WHERE NOT succeeded
GROUP BY ticker, source, successes
