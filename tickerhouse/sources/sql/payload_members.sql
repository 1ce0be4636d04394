SELECT payload_id, ticker, fetched_at, member.key AS field, member.type AS kind, member.value AS value
FROM (SELECT DISTINCT * FROM company_payloads),
    json_each(CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END) AS member
