-- uses: judged_bars
SELECT
    ticker, fetched_at, trade_date, open, high, low, close, volume, dividends, stock_splits,
    CASE
        WHEN is_stale THEN 'freshness'
        WHEN broken[-1] LIKE '%between' THEN 'expect_column_values_to_be_between'
        WHEN broken[-1] LIKE '%not_null' THEN 'expect_column_values_to_not_be_null'
        ELSE 'expect_ohlc_consistency'
    END AS failed_expectation,
    CASE WHEN is_stale THEN 'index' WHEN broken = [] THEN 'multi-column' ELSE split_part(broken[-1], '_', 1) END
        AS failed_column,
    newest_date AS quarantine_date
FROM judged_bars
WINDOW delivery AS (PARTITION BY ticker, fetched_at)
QUALIFY is_stale OR broken <> [] OR bool_and(broken = []) OVER delivery AND bool_or(is_inconsistent) OVER delivery
