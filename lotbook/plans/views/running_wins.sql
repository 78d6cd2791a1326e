-- uses: trade_figures
-- Every closed trade with the counts through the end of its exit day.
SELECT trade_id, sell_shares_date_3, sell_datetime,
    count(trade_id) FILTER (profit > 0) OVER through_day AS trades_won,
    count(trade_id) OVER through_day AS trades_total,
    100 * trades_won / nullif(trades_total, 0) AS rate,
    row_number() OVER (PARTITION BY sell_shares_date_3 ORDER BY sell_datetime DESC NULLS FIRST, trade_id NULLS LAST)
        AS row_num_in_window
FROM trade_figures
WHERE closed
WINDOW through_day AS (ORDER BY sell_shares_date_3 NULLS LAST)
