-- uses: stage_news
SELECT DISTINCT ON (article_id)
    article_id, headline, summary, source_name, source_link, published_at,
    list_sort(list(ticker) OVER (PARTITION BY article_id)) AS tickers,
    count(*) OVER (PARTITION BY article_id) AS ticker_count
FROM stage_news
WHERE article_id <> ''
ORDER BY published_at DESC, ticker
