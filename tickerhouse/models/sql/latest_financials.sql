-- uses: financials_pivot
SELECT DISTINCT ON (ticker) * FROM financials_pivot ORDER BY fiscal_year DESC
