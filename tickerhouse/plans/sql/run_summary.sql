-- uses: ingest_prices_company, ingest_filings, ingest_news
WITH last_of_day AS (
    SELECT DISTINCT ON (source, ticker, run_date) source, fetched_at::DATE AS run_date, status
    FROM (
        SELECT 'stock_prices' AS source, ticker, fetched_at, status FROM ingest_prices_company
        UNION ALL SELECT 'financials', ticker, fetched_at, status FROM ingest_filings
        UNION ALL SELECT 'news', ticker, fetched_at, status FROM ingest_news
    )
    ORDER BY fetched_at DESC
)
SELECT
    source, run_date,
    (SELECT count(DISTINCT ticker) FROM tickers) AS total,
    count(*) FILTER (status = 'successful') AS successful,
    count(*) FILTER (status = 'quarantined') AS quarantined,
    count(*) FILTER (status = 'failed') AS failed,
    (SELECT count(DISTINCT ticker) FROM tickers) - count(*) AS undelivered
FROM last_of_day
GROUP BY source, run_date
