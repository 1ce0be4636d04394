SELECT DISTINCT ticker, fetched_at, trade_date, open, high, low, close, volume, dividends, stock_splits
FROM (
    SELECT ticker, fetched_at, trade_date, CASE
        WHEN NOT isnan(COLUMNS(* EXCLUDE (ticker, fetched_at, trade_date)))
        THEN COLUMNS(* EXCLUDE (ticker, fetched_at, trade_date))
    END AS "\0"
    FROM price_bars
)
