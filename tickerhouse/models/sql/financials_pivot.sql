-- uses: stage_financials
SELECT
    ticker, fiscal_year,
    max(value) FILTER (label = 'Total Revenue') AS total_revenue,
    max(value) FILTER (label = 'Net Income (Loss) Attributable to Parent') AS net_income,
    max(value) FILTER (label = 'Net Cash Provided by (Used in) Operating Activities') AS operating_cash_flow,
    max(value) FILTER (label = 'Payments to Acquire Property, Plant, and Equipment') AS capex,
    operating_cash_flow - capex AS free_cash_flow,
    max(value) FILTER (label = 'Assets') AS total_assets,
    max(value) FILTER (label = 'Liabilities') AS total_liabilities
FROM stage_financials
GROUP BY ticker, fiscal_year
