-- uses: bars_by_span
SELECT
    ticker, trade_date, open AS open_price, high AS high_price, low AS low_price, close AS close_price,
    volume, dividends, stock_splits, CASE span WHEN 'early' THEN 1 ELSE 2 END AS load_run
FROM bars_by_span
WHERE span = 'early'
    OR span = 'all' AND trade_date > ALL (SELECT max(trade_date) FROM bars_by_span WHERE span = 'early' GROUP BY span)
