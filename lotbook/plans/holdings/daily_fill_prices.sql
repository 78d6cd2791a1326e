-- uses: fills
SELECT symbol, price_date, count(*) AS fills, sum(amount)::BIGINT AS shares, min(price)::DECIMAL(8, 4) AS lowest_price,
    median(price::DECIMAL(9, 5)) AS median_price, max(price)::DECIMAL(8, 4) AS highest_price
FROM fills
GROUP BY symbol, price_date
