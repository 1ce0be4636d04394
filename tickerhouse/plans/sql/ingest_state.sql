-- uses: logged_fetches
SELECT
    ticker, source,
    max(fetched_at) AS last_fetched_at,
    CASE WHEN arg_max(succeeded, fetched_at) THEN 'successful' ELSE 'failed' END AS status,
    arg_max(retries, fetched_at) AS retries,
    last_success_at,
    count(*) FILTER ((fetched_at > last_success_at) IS NOT FALSE) AS failures_since
FROM (
    SELECT *, max(fetched_at) FILTER (succeeded) OVER (PARTITION BY ticker, source) AS last_success_at
    FROM logged_fetches
)
GROUP BY ticker, source, last_success_at
