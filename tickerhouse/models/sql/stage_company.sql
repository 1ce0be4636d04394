-- uses: distinct_snapshots
SELECT
    ticker, fetched_at::DATE AS snapshot_date, long_name AS company_name, long_business_summary AS description,
    sector_disp AS sector, industry_disp AS industry, country, currency, current_price, trailing_pe, forward_pe,
    try_cast(total_revenue AS BIGINT) AS revenue, trailing_eps, forward_eps, profit_margins AS profit_margin,
    return_on_equity, return_on_assets, revenue_growth, earnings_growth, debt_to_equity, quick_ratio,
    dividend_yield, try_cast(market_cap AS BIGINT) AS market_cap, beta
FROM distinct_snapshots
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY ticker, fetched_at::DATE)
