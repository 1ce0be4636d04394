-- uses: bars_by_span
-- The keys of silver prices after two runs of the weekday job.
SELECT ticker, trade_date
FROM bars_by_span
WHERE ticker IN (SELECT ticker FROM tickers)
QUALIFY span = 'early' OR span = 'all' AND (trade_date > max(trade_date) FILTER (span = 'early') OVER ()) IS NOT FALSE
