-- uses: timed_entries
SELECT
    ticker, time_bucket(INTERVAL 4 HOURS, published_at) AS window_start,
    count(DISTINCT article_id) AS articles, max(published_at) AS last_published_at
FROM timed_entries
WHERE published_at IS NOT NULL AND article_id IS NOT NULL
GROUP BY ALL
