SELECT
    path,
    split_part(path, '/', 2) AS domain,
    list_filter(
        CASE domain
            WHEN 'financials' THEN ['ticker', 'statement', 'year']
            ELSE ['ticker', 'year', 'month', 'date']
        END,
        lambda name: NOT contains(path, name || '=')
    ) AS missing_keys
FROM lake_files
WHERE regexp_matches(path, '^bronze/(stock_prices|company_info|news|financials)/') AND suffix(path, '.parquet')
