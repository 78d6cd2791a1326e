-- uses: running_wins
SELECT trade_id, sell_shares_date_3, sell_datetime, trades_won, trades_total,
    round((avg(rate) OVER (ORDER BY sell_shares_date_3 NULLS LAST ROWS 9 PRECEDING))::DECIMAL(18, 10), 1)::DOUBLE
        AS win_rate_10_sma,
    round(rate::DECIMAL(18, 10), 1)::DOUBLE AS win_rate_cumulative, row_num_in_window
FROM running_wins
WHERE row_num_in_window = 1
