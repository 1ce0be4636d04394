SELECT *
FROM (VALUES
    ('early', TIMESTAMP '-infinity', TIMESTAMP '2026-03-09'),
    ('late', TIMESTAMP '2026-03-09', TIMESTAMP 'infinity'),
    ('all', TIMESTAMP '-infinity', TIMESTAMP 'infinity')
) AS spans (span, span_start, span_end)
