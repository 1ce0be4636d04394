-- uses: distinct_bars, fetch_spans
SELECT DISTINCT ON (span, ticker, trade_date) span, distinct_bars.* EXCLUDE (fetched_at)
FROM distinct_bars
JOIN fetch_spans ON fetched_at >= span_start AND fetched_at < span_end
ORDER BY fetched_at DESC
