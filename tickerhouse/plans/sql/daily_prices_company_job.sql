-- uses: loaded_prices, loaded_snapshots, health_score
WITH seen AS (
    SELECT DISTINCT ON (ticker, snapshot_date < '2026-03-09') * FROM loaded_snapshots ORDER BY snapshot_date DESC
),
companies AS (
    SELECT
        ticker, max(snapshot_date) AS snapshot_date, arg_max_null(company_name, snapshot_date) AS company_name,
        count(DISTINCT to_json([company_name, description, sector, industry, country])) AS versions
    FROM seen
    GROUP BY ticker
)
SELECT
    ticker, snapshot_date, company_name, total_score, health_label,
    count(trade_date) AS bars, max(trade_date) AS last_trade_date, versions
FROM companies
JOIN health_score USING (ticker)
LEFT JOIN loaded_prices USING (ticker)
GROUP BY ALL
