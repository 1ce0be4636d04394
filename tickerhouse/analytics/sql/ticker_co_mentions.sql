WITH mentions AS (
    SELECT *, count(*) OVER (PARTITION BY ticker) AS articles
    FROM (SELECT DISTINCT ticker, coalesce(id, link) AS article FROM news_entries WHERE article <> '')
)
SELECT
    a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS shared_articles,
    count(*) / (a.articles + b.articles - count(*)) AS overlap
FROM mentions AS a
JOIN mentions AS b ON a.article = b.article AND a.ticker < b.ticker
GROUP BY a.ticker, b.ticker, a.articles, b.articles
