-- uses: land_prices, land_statements, land_news, stage_company
SELECT domain, ticker, count(*) AS row_count, min(year)::INT AS first_year, max(year)::INT AS last_year
FROM (
    SELECT 'stock_prices' AS domain, ticker, year(trade_date) AS year FROM land_prices
    UNION ALL SELECT 'financials', ticker, year FROM land_statements
    UNION ALL SELECT 'news', ticker, year(publish_day) FROM land_news
    UNION ALL SELECT 'company_info', ticker, year(snapshot_date) FROM stage_company
)
GROUP BY ALL
