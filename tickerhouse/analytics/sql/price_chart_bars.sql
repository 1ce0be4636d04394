-- uses: land_prices
SELECT
    ticker, grain, date_trunc(grain, trade_date)::DATE AS period_start,
    arg_min(open, trade_date) AS open_price, max(high) AS high_price, min(low) AS low_price,
    arg_max(close, trade_date) AS close_price,
    coalesce(sum(volume) FILTER (volume >= 0), 0)::BIGINT AS volume,
    count(*) AS trading_days
FROM (SELECT *, unnest(['week', 'month']) AS grain FROM land_prices)
WHERE isfinite(COLUMNS('^(open|high|low|close)$')) AND COLUMNS('^(open|high|low|close)$') >= 0.01
GROUP BY ALL
