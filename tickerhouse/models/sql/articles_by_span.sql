-- uses: timed_entries, fetch_spans
SELECT DISTINCT ON (span, ticker, article_id)
    span, ticker, article_id, title AS headline, link AS source_link, published_at, source AS source_name, summary
FROM timed_entries
JOIN fetch_spans ON fetched_at >= span_start AND fetched_at < span_end
WHERE published_at IS NOT NULL
ORDER BY publish_day DESC, fetched_at DESC, item_pos DESC
