-- uses: judged_bars
SELECT DISTINCT ON (ticker, trade_date)
    ticker, trade_date, fetched_at, open AS open_price, high AS high_price, low AS low_price,
    close AS close_price, volume, dividends, stock_splits
FROM judged_bars
QUALIFY NOT bool_or(is_stale OR broken <> [] OR is_inconsistent) OVER (PARTITION BY ticker, fetched_at)
ORDER BY fetched_at DESC
