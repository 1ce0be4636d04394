WITH cells AS (
    SELECT 'price_bars' AS table_name, *
    FROM (UNPIVOT (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS "\0" FROM price_bars) ON *)
    UNION ALL
    SELECT 'company_info', *
    FROM (UNPIVOT (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS "\0" FROM company_info) ON *)
    UNION ALL
    SELECT 'statement_lines', *
    FROM (UNPIVOT (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS "\0" FROM statement_lines) ON *)
    WHERE name <> 'periods'
    UNION ALL
    SELECT 'news_entries', *
    FROM (UNPIVOT (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS "\0" FROM news_entries) ON *)
),
typed AS (
    SELECT
        table_name, name AS column_name, value.kind AS kind,
        CASE WHEN kind IN ('INTEGER', 'BIGINT', 'DOUBLE') THEN nullif(try_cast(value.text AS DOUBLE), 'NaN') END
            AS number,
        CASE WHEN kind <> 'DOUBLE' THEN value.text WHEN number = 0 THEN '0' ELSE number::VARCHAR END AS text
    FROM cells
)
SELECT
    table_name, column_name, count(*) AS row_count, count(*) - count(text) AS missing,
    count(DISTINCT text) AS distinct_values, min(number) AS min_value, max(number) AS max_value,
    max(length(text)::INT) FILTER (kind = 'VARCHAR') AS max_length
FROM typed
GROUP BY ALL
