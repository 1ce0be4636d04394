-- uses: split_adjusted_prices, stage_company
SELECT
    sector, trade_date, count(*) AS companies, avg(gross_return) AS mean_gross_return,
    sum(gross_return * market_cap) / sum(market_cap) AS weighted_gross_return
FROM split_adjusted_prices AS price
ASOF JOIN stage_company AS known ON price.ticker = known.ticker AND trade_date > snapshot_date
WHERE gross_return IS NOT NULL AND sector IS NOT NULL AND market_cap > 0
GROUP BY ALL
