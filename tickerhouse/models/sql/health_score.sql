-- uses: possible_scores, health_flags
SELECT DISTINCT ON (ticker) ticker, total_score, health_label
FROM possible_scores
JOIN health_flags USING (ticker)
WHERE has_cash_flow::INT = free_cash_flow_score
ORDER BY snapshot_date DESC
