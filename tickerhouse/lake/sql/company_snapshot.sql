-- uses: stage_company
WITH seen AS (
    SELECT DISTINCT ON (ticker, run_day) *, to_json([company_name, description, sector, industry, country]) AS tracked
    FROM stage_company
    JOIN (SELECT unnest(['2026-02-27', '2026-03-06', '2026-03-13', '2026-03-20']::DATE[]) AS run_day)
        ON snapshot_date <= run_day OR run_day = '2026-03-20'
    ORDER BY snapshot_date DESC
),
changes AS (
    SELECT * FROM seen QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY ticker ORDER BY run_day)
)
SELECT
    ticker,
    run_day AS valid_from,
    lead(run_day) OVER (PARTITION BY ticker ORDER BY run_day) AS valid_to,
    company_name, description, sector, industry, country,
    md5(ticker || '|' || run_day) AS scd_id
FROM changes
