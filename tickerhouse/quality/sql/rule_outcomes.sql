-- uses: judged_bars, distinct_snapshots, melt_statements, judged_entries
-- Every rule against every distinct row.
SELECT 'stock_prices' AS source, ticker, fetched_at, NULL AS statement, unnest(map_entries(MAP {
    'between open': open < 0.01, 'between high': high < 0.01, 'between low': low < 0.01,
    'between close': close < 0.01, 'between volume': volume < 0, 'not_null open': open IS NULL,
    'not_null close': close IS NULL, 'ohlc_consistency multi-column': is_inconsistent
})) AS outcome
FROM judged_bars
UNION ALL
SELECT 'company_info', ticker, fetched_at, NULL, unnest(map_entries(MAP {
    'not_null symbol': symbol IS NULL, 'not_null exchange': exchange IS NULL, 'not_null sector': sector IS NULL,
    'not_null industry': industry IS NULL, 'not_null current_price': current_price IS NULL,
    'unique symbol': false, 'between current_price': current_price < 0.01
}))
FROM distinct_snapshots
UNION ALL
SELECT 'financials', ticker, fetched_at, statement, unnest(map_entries(MAP {
    'not_null label': label IS NULL, 'not_null value': value IS NULL,
    'between confidence': confidence NOT BETWEEN 0 AND 1
}))
FROM melt_statements
UNION ALL
SELECT 'news', ticker, fetched_at, NULL, unnest(map_entries(MAP {
    'not_null title': title IS NULL, 'not_null published': published_at IS NULL, 'unique link': repeats_link
}))
FROM judged_entries
