-- uses: trade_figures
SELECT coalesce(size, 'all') AS cap_group, coalesce(price, 'all') AS price_group, coalesce(weekday, 'all') AS day_of_week,
    count(*) AS trades, count(*) FILTER (earned > 0) AS trades_won,
    (2000 * trades_won + trades) // (2 * trades) / 10 AS win_rate, sum(earned)::BIGINT AS profit
FROM (
    SELECT coalesce(cap_group, 'unknown') AS size, coalesce(price_group, 'unknown') AS price,
        coalesce(dayname(entry_date), 'unknown') AS weekday, profit AS earned
    FROM trade_figures
    WHERE closed
)
GROUP BY CUBE (size, price, weekday)
HAVING count(*) > 0
