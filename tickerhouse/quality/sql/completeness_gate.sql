WITH filed AS (
    SELECT DISTINCT ON (ticker) ticker, list(DISTINCT statement) AS statements
    FROM statement_lines
    GROUP BY ticker, fetched_at
    ORDER BY fetched_at DESC
),
gated AS (
    SELECT
        ticker,
        ticker IN (SELECT ticker FROM price_bars) AS has_prices,
        ticker IN (SELECT ticker FROM news_entries) AS has_news,
        list_filter(['income', 'balance', 'cash'], lambda name: list_contains(statements, name) IS NOT TRUE)
            AS missing_statements
    FROM (SELECT DISTINCT ticker FROM tickers)
    LEFT JOIN filed USING (ticker)
)
SELECT *, has_prices AND has_news AND missing_statements = [] AS is_complete FROM gated
