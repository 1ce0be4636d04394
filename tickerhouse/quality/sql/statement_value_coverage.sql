SELECT
    ticker, fetched_at, statement,
    coalesce(sum(len(periods)), 0)::BIGINT AS cells,
    coalesce(sum(len(list_filter(periods, lambda cell: NOT isnan(cell.value)))), 0)::BIGINT AS present,
    present / nullif(cells, 0) AS present_share,
    5 * present >= 4 * cells AS passed,
    CASE WHEN passed THEN 0 ELSE cells - present END AS bad_cells
FROM (SELECT DISTINCT ON (ticker, fetched_at, statement, line_no) * FROM statement_lines)
GROUP BY ticker, fetched_at, statement
