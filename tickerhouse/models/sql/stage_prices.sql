-- uses: land_prices
SELECT * RENAME (open AS open_price, high AS high_price, low AS low_price, close AS close_price)
FROM land_prices
