-- uses: loaded_financials, loaded_scores
SELECT * FROM loaded_financials LEFT JOIN loaded_scores USING (ticker)
