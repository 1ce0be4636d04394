-- uses: company_lookup, health_score
SELECT
    CASE grouping(sector, industry) WHEN 0 THEN 'industry' WHEN 1 THEN 'sector' ELSE 'market' END AS level,
    sector, industry,
    count(*) AS companies,
    count(*) FILTER (health_label = 'Strong') AS strong,
    count(*) FILTER (health_label = 'Moderate') AS moderate,
    count(*) FILTER (health_label = 'Weak') AS weak,
    avg(total_score) AS mean_score,
    median(trailing_pe) FILTER (isfinite(trailing_pe)) AS median_pe
FROM company_lookup
JOIN health_score USING (ticker)
GROUP BY ROLLUP (sector, industry)
