WITH parsed AS (
    SELECT size_bytes, unnest(regexp_extract(
        path,
        '^bronze/(stock_prices|company_info|news)/ticker=([^/]+)'
            || '/year=(\d{4})/month=(\d\d)/date=(\d\d)/[^/]+\.parquet$',
        ['domain', 'ticker', 'y', 'm', 'd']
    ))
    FROM lake_files
),
dated AS (SELECT *, try_cast(concat_ws('-', y, m, d) AS DATE) AS day FROM parsed WHERE domain <> '')
SELECT
    domain, ticker,
    count(*) AS files,
    sum(size_bytes)::BIGINT AS total_bytes,
    count(*) FILTER (size_bytes = 0) AS empty_files,
    count(*) FILTER (day IS NULL) AS bad_dates,
    min(day) FILTER (size_bytes > 0) AS first_day,
    max(day) FILTER (size_bytes > 0) AS last_day
FROM dated
GROUP BY ALL
