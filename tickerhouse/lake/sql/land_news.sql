-- uses: timed_entries
SELECT DISTINCT ON (ticker, publish_day, article_id)
    ticker, publish_day, article_id, published_at, title, link, summary, source
FROM timed_entries
WHERE published_at IS NOT NULL
ORDER BY fetched_at DESC, item_pos DESC
