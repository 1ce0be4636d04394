-- uses: split_adjusted_prices, stage_news
SELECT
    article.ticker, article_id, published_at,
    max(trade_date) FILTER (trade_date < published_at::DATE) AS before_date,
    min(trade_date) FILTER (trade_date > published_at::DATE) AS after_date,
    arg_min(adj_close, trade_date) FILTER (trade_date > published_at::DATE)
        / arg_max(adj_close, trade_date) FILTER (trade_date < published_at::DATE) AS gross_return
FROM stage_news AS article
LEFT JOIN split_adjusted_prices AS price
    ON price.ticker = article.ticker AND trade_date BETWEEN published_at::DATE - 7 AND published_at::DATE + 7
WHERE article_id IS NOT NULL
GROUP BY ALL
