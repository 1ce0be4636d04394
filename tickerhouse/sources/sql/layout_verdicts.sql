-- uses: audited_files
SELECT
    domain,
    count(path) AS files,
    count(*) FILTER (len(missing_keys) > 0) AS misplaced_files,
    min(path) FILTER (len(missing_keys) > 0) AS first_misplaced,
    CASE WHEN files = 0 THEN 'missing' WHEN misplaced_files > 0 THEN 'fail' ELSE 'pass' END AS verdict
FROM (SELECT unnest(['stock_prices', 'company_info', 'news', 'financials']) AS domain)
LEFT JOIN audited_files USING (domain)
GROUP BY domain
