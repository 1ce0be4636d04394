-- uses: judged_bars
SELECT DISTINCT ON (ticker, trade_date)
    ticker, trade_date, fetched_at, open AS open_price, high AS high_price, low AS low_price,
    close AS close_price, volume, dividends, stock_splits
FROM judged_bars
WHERE broken = [] AND NOT is_inconsistent
ORDER BY fetched_at DESC
