-- uses: line_items_by_span
SELECT
    ticker, fiscal_year, statement, label, section, confidence_score, value,
    CASE
        WHEN count(*) OVER item = 1 THEN CASE span WHEN 'early' THEN 'kept' ELSE 'inserted' END
        WHEN count(DISTINCT (section, confidence_score, value)) OVER item = 1 THEN 'unchanged'
        ELSE 'updated'
    END AS merge_action
FROM line_items_by_span
WHERE span <> 'all'
WINDOW item AS (PARTITION BY ticker, fiscal_year, statement, label)
QUALIFY span = max(span) OVER item
