-- uses: share_movements
WITH days AS (
    SELECT account_id, symbol, kind, day, sum(shares) AS amount,
        (((2 * sum((price * 10000)::HUGEINT * shares) + amount) // (2 * amount))::INT * 0.0001)::DECIMAL(8, 4) AS price,
        sum(IF(kind = 'sale', amount, -amount)) OVER (PARTITION BY account_id, symbol ORDER BY day, kind) AS excess
    FROM share_movements
    WHERE kind <> 'left'
    GROUP BY account_id, symbol, kind, day
), lots AS (
    SELECT *, sum(amount - uncovered) OVER (PARTITION BY account_id, symbol, kind ORDER BY day) AS through,
        through - (amount - uncovered) AS earlier,
        sum(IF(kind = 'sale', amount - uncovered, 0)) OVER (PARTITION BY account_id, symbol) AS all_sold
    FROM (
        SELECT *, greatest(0, excess - greatest(0, max(excess) OVER (
            PARTITION BY account_id, symbol ORDER BY day, kind ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ))) AS uncovered
        FROM days
    )
), pieces (account_id, symbol, buy_date, sell_date, shares, buy_price, sell_price, status) AS (
    SELECT account_id, symbol, buy.day, sale.day, least(buy.through, sale.through) - greatest(buy.earlier, sale.earlier),
        buy.price, sale.price, 'matched'
    FROM (FROM lots WHERE kind = 'purchase') AS buy JOIN (FROM lots WHERE kind = 'sale') AS sale USING (account_id, symbol)
    UNION ALL
    SELECT account_id, symbol, day, NULL, through - greatest(earlier, all_sold), price, NULL, 'held'
    FROM lots WHERE kind = 'purchase'
    UNION ALL
    SELECT account_id, symbol, NULL, day, uncovered, NULL, price, 'uncovered' FROM lots
)
SELECT account_id, symbol, buy_date, sell_date, shares::BIGINT AS shares, buy_price, sell_price,
    ((sell_price - buy_price) * shares::BIGINT)::DECIMAL(28, 4) AS gain, sell_date > buy_date + INTERVAL 1 YEAR AS long_term,
    status
FROM pieces
WHERE shares > 0
