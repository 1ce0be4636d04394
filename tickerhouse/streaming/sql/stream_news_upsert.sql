-- uses: timed_entries
SELECT DISTINCT ON (ticker, article_id)
    ticker, article_id, title AS headline, link AS source_link, published_at, source AS source_name, summary,
    min(fetched_at) OVER (PARTITION BY ticker, article_id) AS first_fetched_at, fetched_at AS last_fetched_at
FROM timed_entries
WHERE published_at IS NOT NULL AND article_id IS NOT NULL
ORDER BY fetched_at DESC, item_pos DESC
