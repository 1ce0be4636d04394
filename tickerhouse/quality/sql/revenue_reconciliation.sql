-- uses: company_lookup, financials_pivot
WITH filed AS (
    SELECT DISTINCT ON (ticker) ticker, fiscal_year, total_revenue * 1000000 AS filed_revenue
    FROM financials_pivot
    WHERE total_revenue IS NOT NULL
    ORDER BY fiscal_year DESC
)
SELECT
    ticker, revenue AS vendor_revenue, fiscal_year, filed_revenue,
    revenue / nullif(filed_revenue, 0) AS revenue_ratio,
    ['both', 'filing_only', 'vendor_only', 'neither'][1 + (revenue IS NULL)::INT + 2 * (filed_revenue IS NULL)::INT]
        AS coverage
FROM (SELECT ticker FROM company_lookup UNION SELECT ticker FROM financials_pivot)
LEFT JOIN company_lookup USING (ticker)
LEFT JOIN filed USING (ticker)
