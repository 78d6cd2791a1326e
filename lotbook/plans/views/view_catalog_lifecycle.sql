-- uses: enriched_trades, monthly_return, win_rate_cumulative, win_rate_by_entry_weekday
SELECT *, true AS listed_before_drop, false AS listed_after_drop
FROM (
    SELECT 'enriched_trades' AS view_name, 34 AS column_count, count(*) AS row_count FROM enriched_trades
    UNION ALL SELECT 'monthly_return', 2, count(*) FROM monthly_return
    UNION ALL SELECT 'win_rate_cumulative', 8, count(*) FROM win_rate_cumulative
    UNION ALL SELECT 'win_rate_by_entry_weekday', 5, count(*) FROM win_rate_by_entry_weekday
)
