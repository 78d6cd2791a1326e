-- uses: running_wins
SELECT trade_id, sell_shares_date_3, sell_datetime, trades_won, trades_total,
    round((avg(rate) OVER last_ten)::DECIMAL(18, 10), 1)::DOUBLE AS win_rate_10_sma,
    round(rate::DECIMAL(18, 10), 1)::DOUBLE AS win_rate_cumulative, row_num_in_window
FROM running_wins
WINDOW last_ten AS (ORDER BY sell_shares_date_3 NULLS LAST, row_num_in_window ROWS 9 PRECEDING)
