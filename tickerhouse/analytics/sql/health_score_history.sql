-- uses: melt_statements, possible_scores
WITH known AS (
    SELECT *
    FROM (SELECT ticker, snapshot_date FROM stage_company)
    JOIN melt_statements USING (ticker)
    WHERE fetched_at::DATE <= snapshot_date AND year IS NOT NULL
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY ticker, snapshot_date, statement, year)
),
items AS (
    SELECT DISTINCT ON (ticker, snapshot_date, statement, label) *
    FROM known
    QUALIFY fiscal_year = max(fiscal_year) OVER (PARTITION BY ticker, snapshot_date)
    ORDER BY confidence DESC NULLS LAST, value DESC
),
cash AS (
    SELECT
        ticker, snapshot_date,
        max(value) FILTER (label = 'Net Cash Provided by (Used in) Operating Activities')
            - max(value) FILTER (label = 'Payments to Acquire Property, Plant, and Equipment') AS free_cash_flow
    FROM items
    GROUP BY ALL
)
SELECT
    ticker, snapshot_date, free_cash_flow, total_score, health_label,
    lag(health_label) OVER (PARTITION BY ticker ORDER BY snapshot_date) AS previous_label
FROM possible_scores
LEFT JOIN cash USING (ticker, snapshot_date)
WHERE has_cash_flow = ((free_cash_flow > 0 AND NOT isnan(free_cash_flow)) IS TRUE)
