-- uses: distinct_snapshots
SELECT
    ticker, fetched_at, symbol, exchange, sector, industry, current_price,
    CASE
        WHEN current_price < 0.01 THEN 'expect_column_values_to_be_between'
        ELSE 'expect_column_values_to_not_be_null'
    END AS failed_expectation,
    CASE
        WHEN current_price IS NULL OR current_price < 0.01 THEN 'current_price'
        WHEN industry IS NULL THEN 'industry'
        WHEN sector IS NULL THEN 'sector'
        WHEN exchange IS NULL THEN 'exchange'
        WHEN symbol IS NULL THEN 'symbol'
    END AS failed_column,
    fetched_at::DATE AS quarantine_date
FROM distinct_snapshots
WHERE failed_column IS NOT NULL
