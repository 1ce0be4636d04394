-- uses: articles_by_span
SELECT DISTINCT ON (ticker, article_id) * EXCLUDE (span)
FROM articles_by_span
WHERE ticker IN (SELECT ticker FROM tickers)
QUALIFY span = 'early'
    OR span = 'all' AND (published_at > max(published_at) FILTER (span = 'early') OVER ()) IS NOT FALSE
ORDER BY published_at DESC
