-- uses: melt_statements, fetch_spans
WITH newest AS (
    SELECT *
    FROM melt_statements
    JOIN fetch_spans ON fetched_at >= span_start AND fetched_at < span_end
    WHERE year IS NOT NULL
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY span, ticker, statement, year)
)
SELECT DISTINCT ON (span, ticker, fiscal_year, statement, label)
    span, ticker, fiscal_year, statement, label, section, confidence AS confidence_score, value,
    year AS ingestion_year
FROM newest
ORDER BY confidence DESC NULLS LAST, value DESC, section NULLS LAST, year DESC
