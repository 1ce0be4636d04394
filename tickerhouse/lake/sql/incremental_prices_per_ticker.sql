-- uses: bars_by_span
SELECT
    ticker, trade_date, open AS open_price, high AS high_price, low AS low_price, close AS close_price,
    volume, dividends, stock_splits, CASE span WHEN 'early' THEN 1 ELSE 2 END AS load_run
FROM bars_by_span
QUALIFY span = 'early'
    OR span = 'all' AND (trade_date > max(trade_date) FILTER (span = 'early') OVER (PARTITION BY ticker)) IS NOT FALSE
