-- uses: payload_members
SELECT
    field,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(DISTINCT payload_id) AS payloads,
    count(DISTINCT ticker) AS tickers,
    min(fetched_at::DATE) AS first_seen,
    max(fetched_at::DATE) AS last_seen
FROM payload_members
GROUP BY ALL
