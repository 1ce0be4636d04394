-- uses: judged_cells
SELECT
    ticker, fetched_at, statement, line_no, period_pos, label, confidence, period, value,
    CASE
        WHEN reason = 'stale' THEN 'freshness'
        WHEN confidence NOT BETWEEN 0 AND 1 THEN 'expect_column_values_to_be_between'
        ELSE 'expect_column_values_to_not_be_null'
    END AS failed_expectation,
    CASE WHEN reason = 'stale' THEN 'year' WHEN confidence NOT BETWEEN 0 AND 1 THEN 'confidence' ELSE 'label' END
        AS failed_column,
    fetched_at::DATE AS quarantine_date
FROM judged_cells
WHERE reason = 'stale' AND statement = 'income' OR reason = 'rules' AND is_bad
