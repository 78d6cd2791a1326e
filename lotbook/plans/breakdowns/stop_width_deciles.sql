-- uses: trade_figures
SELECT decile, min(stop_width) AS min_ratio, max(stop_width) AS max_ratio, count(*) AS trades,
    count(*) FILTER (earned > 0) AS trades_won, (2000 * trades_won + trades) // (2 * trades) / 10 AS win_rate,
    sum(earned)::BIGINT AS profit
FROM (
    SELECT stop_width, profit AS earned,
        (1 + 10 * (rank() OVER (ORDER BY stop_width) - 1) // count(*) OVER ())::INT AS decile
    FROM trade_figures
    WHERE closed AND 0 < initial_stop_loss AND initial_stop_loss < entry_price AND adr_percent > 0
)
GROUP BY decile
