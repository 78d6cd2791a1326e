-- uses: typed_sheet_rows as trades, monthly_return, win_rate_cumulative as days, win_rate_by_entry_weekday
SELECT 'monthly_return' AS view_name, row_number() OVER (ORDER BY month_of_date NULLS LAST) AS view_position,
    month_of_date AS row_label, sum_profit_per_month::DOUBLE AS figure
FROM monthly_return
UNION ALL
SELECT 'win_rate_cumulative', row_number() OVER (ORDER BY sell_datetime NULLS LAST, sell_shares_date_3 NULLS LAST),
    strftime(sell_shares_date_3, '%Y-%m-%d'), win_rate_cumulative
FROM days
UNION ALL
SELECT 'win_rate_by_entry_weekday', row_number() OVER (ORDER BY day_of_week_num NULLS LAST), day_of_week,
    win_rate_by_entry_day
FROM win_rate_by_entry_weekday
