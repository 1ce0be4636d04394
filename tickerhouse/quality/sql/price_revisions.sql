-- uses: distinct_bars
WITH paired AS (
    SELECT bar, lag(bar) OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at) AS earlier
    FROM distinct_bars AS bar
)
SELECT
    bar.ticker, bar.trade_date, bar.fetched_at, earlier.fetched_at AS previous_fetched_at,
    list_filter([
        CASE WHEN bar.open IS DISTINCT FROM earlier.open THEN 'open' END,
        CASE WHEN bar.high IS DISTINCT FROM earlier.high THEN 'high' END,
        CASE WHEN bar.low IS DISTINCT FROM earlier.low THEN 'low' END,
        CASE WHEN bar.close IS DISTINCT FROM earlier.close THEN 'close' END,
        CASE WHEN bar.volume IS DISTINCT FROM earlier.volume THEN 'volume' END,
        CASE WHEN bar.dividends IS DISTINCT FROM earlier.dividends THEN 'dividends' END,
        CASE WHEN bar.stock_splits IS DISTINCT FROM earlier.stock_splits THEN 'stock_splits' END
    ], lambda name: name IS NOT NULL) AS changed_columns,
    earlier.close AS old_close, bar.close AS new_close
FROM paired
WHERE previous_fetched_at IS NOT NULL AND len(changed_columns) > 0
