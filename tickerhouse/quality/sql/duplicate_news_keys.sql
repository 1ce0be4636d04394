-- uses: land_news
SELECT
    ticker, article_id, count(*) AS copies,
    min(published_at) AS first_published_at, max(published_at) AS last_published_at
FROM land_news
GROUP BY ticker, article_id
HAVING copies > 1 OR article_id IS NULL
