-- uses: line_items_by_span
SELECT * EXCLUDE (span) FROM line_items_by_span WHERE span = 'all'
