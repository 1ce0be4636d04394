-- uses: bars_by_span
SELECT * EXCLUDE (span) FROM bars_by_span WHERE span = 'all'
