-- uses: melt_statements
WITH quarters AS (
    SELECT DISTINCT ON (ticker, period_end) ticker, period_end, value AS revenue
    FROM melt_statements
    WHERE statement = 'income' AND label = 'Total Revenue' AND contains(period, '(Q') AND period_end IS NOT NULL
    ORDER BY fetched_at DESC, confidence DESC NULLS LAST, value DESC
),
summed AS (
    SELECT *, CASE
        WHEN period_end - lag(period_end, 3) OVER ordered <= 300 THEN sum(revenue) OVER (ordered ROWS 3 PRECEDING)
    END AS trailing_revenue
    FROM quarters
    WINDOW ordered AS (PARTITION BY ticker ORDER BY period_end)
)
SELECT *, CASE
    WHEN period_end - lag(period_end, 4) OVER ordered <= 380 AND lag(trailing_revenue, 4) OVER ordered > 0
        THEN trailing_revenue / lag(trailing_revenue, 4) OVER ordered
END AS growth_factor
FROM summed
WINDOW ordered AS (PARTITION BY ticker ORDER BY period_end)
