-- uses: company_metrics
SELECT
    ticker, snapshot_date, sector,
    ((profit_margin_pct > 10) IS TRUE)::INT AS profit_margin_score,
    ((return_on_equity_pct > 15) IS TRUE)::INT AS return_on_equity_score,
    ((trailing_pe < 25) IS TRUE)::INT AS trailing_pe_score,
    ((debt_to_equity < 100) IS TRUE)::INT AS debt_to_equity_score,
    ((quick_ratio > 1) IS TRUE)::INT AS quick_ratio_score,
    ((dividend_yield > 1) IS TRUE)::INT AS dividend_yield_score,
    ((revenue_growth_pct > 5) IS TRUE)::INT AS revenue_growth_score,
    ((earnings_growth_pct > 5) IS TRUE)::INT AS earnings_growth_score
FROM company_metrics
