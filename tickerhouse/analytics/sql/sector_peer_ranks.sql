-- uses: company_lookup
SELECT
    ticker, metric, sector, value,
    count(*) OVER peer_group AS peers,
    rank() OVER (peer_group ORDER BY CASE WHEN metric IN ('trailing_pe', 'debt_to_equity') THEN value ELSE -value END)
        AS peer_rank,
    median(value) OVER peer_group AS sector_median
FROM company_lookup UNPIVOT (value FOR metric IN (
    profit_margin_pct, return_on_equity_pct, trailing_pe, debt_to_equity, quick_ratio, dividend_yield,
    revenue_growth_pct, earnings_growth_pct
))
WHERE sector IS NOT NULL AND isfinite(value)
WINDOW peer_group AS (PARTITION BY sector, metric)
