-- uses: timed_entries
SELECT
    *,
    count(link) OVER (PARTITION BY ticker, fetched_at, link) > 1 AS repeats_link,
    max(publish_day) OVER (PARTITION BY ticker, fetched_at) AS newest_date,
    fetched_at::DATE - newest_date > 3 AS is_stale
FROM timed_entries
