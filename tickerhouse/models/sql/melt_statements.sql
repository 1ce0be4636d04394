WITH cells AS (
    SELECT * EXCLUDE (periods), generate_subscripts(periods, 1)::INT - 1 AS period_pos, unnest(periods) AS cell
    FROM (SELECT DISTINCT ON (ticker, fetched_at, statement, line_no) * FROM statement_lines)
)
SELECT
    ticker, fetched_at, statement, line_no, period_pos, label, depth, is_abstract, is_total, section,
    if(isnan(confidence), NULL, confidence) AS confidence,
    cell.period AS period,
    cell.value AS value,
    try_cast(regexp_extract(cell.period, '[0-9]{4}') AS INT) AS year,
    coalesce(try_cast(regexp_extract(cell.period, '[0-9]{4}$') AS INT), year) AS fiscal_year,
    coalesce(
        try_strptime(
            regexp_extract(trim(split_part(cell.period, '(', 1)), '^[A-Za-z]{3} \d\d?, \d{4}$'), '%b %d, %Y'
        )::DATE,
        make_date(fiscal_year, 12, 31)
    ) AS period_end
FROM cells
WHERE NOT isnan(cell.value)
