-- uses: company_metrics
SELECT ticker, snapshot_date, column_name, 'not_null' AS assertion, 'error' AS severity, NULL::DOUBLE AS observed
FROM company_metrics UNPIVOT INCLUDE NULLS (text FOR column_name IN (sector, company_name))
WHERE text IS NULL
UNION ALL
SELECT ticker, snapshot_date, column_name, 'accepted_range', 'warn', number
FROM company_metrics UNPIVOT (number FOR column_name IN (return_on_equity_pct, profit_margin_pct))
WHERE abs(number) > 500
