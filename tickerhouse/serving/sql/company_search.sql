-- uses: company_lookup, health_score
WITH tried AS (
    SELECT *, unnest(map_entries(MAP {
        'by_text': regexp_matches(concat(ticker, ' ', company_name), '[Tt][Ee][Cc][Hh]'),
        'by_sector': sector = 'Energy',
        'by_budget': current_price BETWEEN 0.01 AND 50,
        'combined': regexp_matches(concat(ticker, ' ', company_name), '[Oo][Rr]')
            AND sector = 'Technology' AND current_price BETWEEN 0.01 AND 200
    })) AS attempt
    FROM company_lookup
    JOIN health_score USING (ticker)
)
SELECT
    attempt.key AS search_name, ticker,
    row_number() OVER (PARTITION BY search_name ORDER BY total_score DESC, ticker) AS result_rank,
    company_name, sector, current_price, total_score, health_label
FROM tried
WHERE attempt.value
