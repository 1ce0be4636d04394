-- uses: melt_statements
SELECT ticker, statement, year, line_no, period_pos, fetched_at, label, section, confidence, period, value
FROM melt_statements
WHERE year IS NOT NULL
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY ticker, statement, year)
