-- uses: stage_financials
WITH figures AS (
    SELECT ticker, fiscal_year, map(list(label), list(value)) AS line
    FROM (
        SELECT ticker, fiscal_year, coalesce(label, '') AS label, max(value) AS value
        FROM stage_financials
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT
    this.ticker, this.fiscal_year,
    list_sum([this.line['Commercial Paper'], this.line['Term Debt, Current'], this.line['Term Debt, Noncurrent']])
        AS total_debt,
    this.line['Earnings Per Share'] AS eps,
    100 * this.line['Net Income (Loss) Attributable to Parent'] / nullif(this.line['Total Revenue'], 0)
        AS net_margin_pct,
    100 * this.line['Net Income (Loss) Attributable to Parent'] / nullif(this.line['Total Equity'], 0)
        AS return_on_equity_pct,
    100 * total_debt / nullif(this.line['Total Equity'], 0) AS debt_to_equity_pct,
    this.line['Current Assets'] / nullif(this.line['Current Liabilities'], 0) AS current_ratio,
    100 * (this.line['Total Revenue'] - earlier.line['Total Revenue']) / nullif(abs(earlier.line['Total Revenue']), 0)
        AS revenue_growth_pct,
    100 * (eps - earlier.line['Earnings Per Share']) / nullif(abs(earlier.line['Earnings Per Share']), 0)
        AS eps_growth_pct
FROM figures AS this
LEFT JOIN figures AS earlier ON earlier.ticker = this.ticker AND earlier.fiscal_year = this.fiscal_year - 1
