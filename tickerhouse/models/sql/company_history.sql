-- uses: stage_company
WITH changes AS (
    SELECT *, to_json([company_name, description, sector, industry, country]) AS tracked
    FROM stage_company
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY ticker ORDER BY snapshot_date)
)
SELECT
    ticker,
    snapshot_date AS valid_from,
    lead(snapshot_date) OVER (PARTITION BY ticker ORDER BY snapshot_date) AS valid_to,
    company_name, description, sector, industry, country
FROM changes
