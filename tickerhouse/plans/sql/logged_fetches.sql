SELECT ticker, source, fetched_at, count(error) < count(*) AS succeeded, max(attempt) - 1 AS retries
FROM fetch_log
GROUP BY ticker, source, fetched_at
