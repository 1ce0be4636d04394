-- uses: payload_members
WITH fields AS (
    SELECT
        payload_id,
        lower(field) AS name,
        any_value(CASE WHEN kind = 'VARCHAR' THEN value ->> '$' END) AS text,
        any_value(CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(value AS DOUBLE) END) AS number
    FROM payload_members
    GROUP BY ALL
),
decoded AS (
    SELECT payload_id, map(list(name), list(text)) AS texts, map(list(name), list(number)) AS numbers
    FROM fields
    GROUP BY ALL
)
SELECT
    payload_id, ticker, fetched_at,
    coalesce(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), false) AS is_valid,
    texts['symbol'] AS symbol, texts['exchange'] AS exchange, texts['sector'] AS sector,
    texts['industry'] AS industry, texts['sectordisp'] AS sector_disp, texts['industrydisp'] AS industry_disp,
    texts['longname'] AS long_name, texts['longbusinesssummary'] AS long_business_summary,
    texts['country'] AS country, texts['currency'] AS currency,
    numbers['currentprice'] AS current_price, numbers['trailingpe'] AS trailing_pe,
    numbers['forwardpe'] AS forward_pe, numbers['totalrevenue'] AS total_revenue,
    numbers['trailingeps'] AS trailing_eps, numbers['forwardeps'] AS forward_eps,
    numbers['profitmargins'] AS profit_margins, numbers['returnonequity'] AS return_on_equity,
    numbers['returnonassets'] AS return_on_assets, numbers['revenuegrowth'] AS revenue_growth,
    numbers['earningsgrowth'] AS earnings_growth, numbers['debttoequity'] AS debt_to_equity,
    numbers['quickratio'] AS quick_ratio, numbers['dividendyield'] AS dividend_yield,
    numbers['marketcap'] AS market_cap, numbers['beta'] AS beta
FROM (SELECT DISTINCT * FROM company_payloads)
LEFT JOIN decoded USING (payload_id)
