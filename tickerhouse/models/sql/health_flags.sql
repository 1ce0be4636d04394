-- uses: ratio_flags, latest_financials
SELECT
    ticker, sector, fiscal_year, free_cash_flow, COLUMNS('_score$'),
    ((free_cash_flow > 0 AND NOT isnan(free_cash_flow)) IS TRUE)::INT AS free_cash_flow_score
FROM (SELECT DISTINCT ON (ticker) * FROM ratio_flags ORDER BY snapshot_date DESC)
LEFT JOIN latest_financials USING (ticker)
