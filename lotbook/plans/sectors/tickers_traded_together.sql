-- uses: trade_figures
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY symbol) AS frequency
    FROM (
        SELECT DISTINCT (account_id, date_trunc('month', entered)) AS basket, symbol
        FROM trade_figures
        WHERE entered IS NOT NULL AND symbol IN (SELECT ticker FROM stock_sectors)
    )
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS baskets, a.frequency AS baskets_a, b.frequency AS baskets_b,
    count(*) * (SELECT count(DISTINCT basket) FROM bought) / (a.frequency * b.frequency) AS lift
FROM bought AS a JOIN bought AS b ON a.basket = b.basket AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol, a.frequency, b.frequency
HAVING count(*) >= 3
