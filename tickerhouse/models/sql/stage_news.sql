-- uses: articles_by_span
SELECT * EXCLUDE (span) FROM articles_by_span WHERE span = 'all'
