-- uses: loaded_financials, possible_scores
-- Every company's newest score against the pivot that the weekly job loaded.
SELECT DISTINCT ON (ticker) ticker, total_score, health_label
FROM possible_scores
LEFT JOIN (SELECT DISTINCT ON (ticker) * FROM loaded_financials ORDER BY fiscal_year DESC) USING (ticker)
WHERE has_cash_flow = ((free_cash_flow > 0 AND NOT isnan(free_cash_flow)) IS TRUE)
ORDER BY snapshot_date DESC
