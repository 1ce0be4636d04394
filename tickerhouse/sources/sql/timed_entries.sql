SELECT * EXCLUDE (parts), published_at::DATE AS publish_day
FROM (
    SELECT
        *,
        coalesce(id, link) AS article_id,
        regexp_extract(
            upper(trim(published)),
            '^(?:(?:MON|TUE|WED|THU|FRI|SAT|SUN), )?'
                || '(\d\d? [A-Z]{3} \d{4} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d) (GMT|[+-]\d\d[0-5]\d)$',
            ['clock', 'zone']
        ) AS parts,
        try_strptime(parts['clock'], '%d %b %Y %H:%M:%S') - to_minutes(
            CASE parts['zone'][1] WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END
            * coalesce(try_cast(parts['zone'][2:3] AS INT) * 60 + try_cast(parts['zone'][4:5] AS INT), 0)
        ) AS published_at
    FROM (SELECT DISTINCT * FROM news_entries)
)
