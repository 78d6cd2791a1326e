-- uses: trade_figures
SELECT count(trade_id) FILTER (profit > 0) AS trades_won, count(trade_id) AS trades_total,
    (2000 * trades_won + trades_total) // nullif(2 * trades_total, 0) / 10 AS win_rate_by_entry_day,
    dayofweek(entry_date)::INT AS day_of_week_num, dayname(entry_date) AS day_of_week
FROM trade_figures
GROUP BY day_of_week_num, day_of_week
HAVING first(closed ORDER BY trade_id NULLS LAST, closed DESC)
