-- uses: judged_cells, fetch_spans
-- The yearly pivot after two runs of the weekly job.
WITH landed AS (
    SELECT *
    FROM judged_cells
    JOIN fetch_spans ON fetched_at >= span_start AND fetched_at < span_end
    WHERE is_accepted AND ticker IN (SELECT ticker FROM tickers)
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY span, ticker, statement, year)
),
items AS (
    SELECT DISTINCT ON (ticker, fiscal_year, statement, label) *
    FROM landed
    QUALIFY span = 'early'
        OR span = 'all' AND (fiscal_year > max(fiscal_year) FILTER (span = 'early') OVER ()) IS NOT FALSE
    ORDER BY confidence DESC NULLS LAST, value DESC
)
SELECT
    ticker, fiscal_year,
    max(value) FILTER (label = 'Total Revenue') AS total_revenue,
    max(value) FILTER (label = 'Net Income (Loss) Attributable to Parent') AS net_income,
    max(value) FILTER (label = 'Net Cash Provided by (Used in) Operating Activities') AS operating_cash_flow,
    max(value) FILTER (label = 'Payments to Acquire Property, Plant, and Equipment') AS capex,
    operating_cash_flow - capex AS free_cash_flow,
    max(value) FILTER (label = 'Assets') AS total_assets,
    max(value) FILTER (label = 'Liabilities') AS total_liabilities
FROM items
GROUP BY ticker, fiscal_year
