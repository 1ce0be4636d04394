-- uses: company_lookup, latest_financials, filing_ratios, trailing_revenue_growth
SELECT
    ticker, fiscal_year, net_margin_pct, filed.return_on_equity_pct,
    current_price / nullif(eps, 0) AS price_to_earnings, debt_to_equity_pct, current_ratio, eps_growth_pct,
    (dividend_yield > 0) IS TRUE AS pays_dividend, growth_factor AS revenue_growth_factor, free_cash_flow
FROM company_lookup
LEFT JOIN latest_financials USING (ticker)
LEFT JOIN filing_ratios AS filed USING (ticker, fiscal_year)
LEFT JOIN (SELECT DISTINCT ON (ticker) * FROM trailing_revenue_growth ORDER BY period_end DESC) USING (ticker)
