-- uses: stage_news, company_lookup
SELECT
    ticker,
    row_number() OVER (PARTITION BY ticker ORDER BY published_at DESC, article_id)::INT AS feed_rank,
    company_name, article_id, headline, summary, source_name, source_link, published_at
FROM stage_news
JOIN company_lookup USING (ticker)
WHERE headline IS NOT NULL AND article_id IS NOT NULL
QUALIFY feed_rank <= 10
