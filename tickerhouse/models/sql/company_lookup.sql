-- uses: company_metrics
SELECT DISTINCT ON (ticker) * FROM company_metrics ORDER BY snapshot_date DESC
