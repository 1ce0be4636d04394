-- uses: land_prices
WITH factored AS (
    SELECT ticker, trade_date, close AS close_price, coalesce(
        product(stock_splits) FILTER (isfinite(stock_splits) AND stock_splits > 0)
            OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING),
        1
    ) AS split_factor
    FROM land_prices
)
SELECT
    *,
    close_price / split_factor AS adj_close,
    adj_close / lag(adj_close) OVER (PARTITION BY ticker ORDER BY trade_date) AS gross_return
FROM factored
WHERE isfinite(close_price) AND close_price >= 0.01
