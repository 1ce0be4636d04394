-- uses: distinct_bars
SELECT
    *,
    list_filter([
        CASE WHEN open < 0.01 THEN 'open_between' END,
        CASE WHEN high < 0.01 THEN 'high_between' END,
        CASE WHEN low < 0.01 THEN 'low_between' END,
        CASE WHEN close < 0.01 THEN 'close_between' END,
        CASE WHEN open IS NULL THEN 'open_not_null' END,
        CASE WHEN close IS NULL THEN 'close_not_null' END,
        CASE WHEN volume < 0 THEN 'volume_between' END
    ], lambda name: name IS NOT NULL) AS broken,
    (low > open OR low > close OR high < open OR high < close) IS TRUE AS is_inconsistent,
    max(trade_date) OVER (PARTITION BY ticker, fetched_at) AS newest_date,
    fetched_at::DATE - newest_date > 3 AS is_stale
FROM distinct_bars
