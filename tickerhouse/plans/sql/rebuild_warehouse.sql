-- uses: land_prices, stage_news, company_lookup, health_score
SELECT table_name, ticker, count(*) AS row_count
FROM (
    SELECT 'stg_stock_prices' AS table_name, ticker FROM land_prices
    UNION ALL SELECT 'stg_company_info', ticker FROM stage_company
    UNION ALL SELECT 'stg_financials', ticker FROM stage_financials
    UNION ALL SELECT 'stg_news', ticker FROM stage_news
    UNION ALL SELECT 'int_company_metrics', ticker FROM company_metrics
    UNION ALL SELECT 'int_financials_pivot', ticker FROM financials_pivot
    UNION ALL SELECT 'mart_company', ticker FROM company_lookup
    UNION ALL SELECT 'mart_health_score', ticker FROM health_score
)
GROUP BY ALL
