-- uses: rule_outcomes
SELECT
    source, ticker, fetched_at,
    split_part(outcome.key, ' ', 1) AS rule,
    split_part(outcome.key, ' ', 2) AS column_name,
    count(*) FILTER (outcome.value) AS offending_rows,
    count(*) AS row_count,
    statement
FROM rule_outcomes
GROUP BY ALL
HAVING offending_rows > 0
