-- uses: company_lookup, health_score
SELECT ticker, snapshot_date, fiscal_year, total_score, health_label
FROM company_lookup
JOIN health_score USING (ticker)
LEFT JOIN latest_financials USING (ticker)
