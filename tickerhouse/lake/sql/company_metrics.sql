-- uses: stage_company
SELECT
    ticker, snapshot_date, company_name, description, sector, industry, country, currency, current_price,
    trailing_pe, forward_pe, revenue, trailing_eps, forward_eps,
    COLUMNS('^(profit_margin|return_on_.*|.*_growth)$') * 100 AS "\1_pct",
    debt_to_equity, quick_ratio, dividend_yield, market_cap, beta
FROM stage_company
