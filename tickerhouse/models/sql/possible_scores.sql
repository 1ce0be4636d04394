-- uses: ratio_flags
-- Every snapshot's score with and without a positive free cash flow.
SELECT
    ticker, snapshot_date, has_cash_flow,
    CASE
        WHEN sector = 'Financial Services' THEN [0, 2, 3, 5, 6, 8, 9][common + 1]
        WHEN sector IN ('Energy', 'Industrials') THEN [0, 1, 3, 4, 5, 6, 8, 9][common + has_cash_flow::INT + 1]
        ELSE common + has_cash_flow::INT + debt_to_equity_score + quick_ratio_score
    END::DOUBLE AS total_score,
    ['Weak', 'Moderate', 'Strong'][1 + (total_score >= 4)::INT + (total_score >= 7)::INT] AS health_label
FROM (
    SELECT
        *,
        unnest([true, false]) AS has_cash_flow,
        list_sum([*COLUMNS('_score$')])::INT - debt_to_equity_score - quick_ratio_score AS common
    FROM ratio_flags
)
