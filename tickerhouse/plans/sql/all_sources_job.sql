-- uses: loaded_prices, loaded_snapshots, loaded_financials, loaded_scores, news_refresh_job
SELECT
    ticker,
    (SELECT count(*) FROM loaded_prices WHERE ticker = listed.ticker) AS bars,
    (SELECT count(*) FROM loaded_snapshots WHERE ticker = listed.ticker) AS snapshots,
    (SELECT count(*) FROM loaded_financials WHERE ticker = listed.ticker) AS fiscal_years,
    (SELECT count(*) FROM news_refresh_job WHERE ticker = listed.ticker) AS articles,
    total_score, health_label
FROM (SELECT DISTINCT ticker FROM tickers) AS listed
LEFT JOIN (SELECT * FROM loaded_scores SEMI JOIN loaded_snapshots USING (ticker)) USING (ticker)
