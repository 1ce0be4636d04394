-- uses: rule_outcomes
SELECT
    source,
    split_part(outcome.key, ' ', 1) AS rule,
    split_part(outcome.key, ' ', 2) AS column_name,
    count(DISTINCT batch) AS batches,
    count(DISTINCT batch) FILTER (outcome.value) AS failed_batches,
    count(*) FILTER (outcome.value) AS offending_rows
FROM (SELECT *, (ticker, fetched_at, statement) AS batch FROM rule_outcomes)
GROUP BY ALL
