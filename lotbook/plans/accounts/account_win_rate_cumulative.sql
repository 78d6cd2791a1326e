-- uses: trade_figures
WITH days AS (
    SELECT DISTINCT account_id, exited AS exit_date,
        count(*) FILTER (profit > 0) OVER so_far AS trades_won, count(*) OVER so_far AS trades_total,
        100 * count(*) FILTER (profit > 0) OVER recent / count(*) OVER recent AS recent_rate
    FROM trade_figures
    WHERE closed AND trade_id IS NOT NULL AND exited IS NOT NULL
    WINDOW so_far AS (PARTITION BY account_id ORDER BY exited),
        recent AS (PARTITION BY account_id ORDER BY exited RANGE INTERVAL 29 DAYS PRECEDING)
)
SELECT account_id, exit_date, trades_won, trades_total,
    (2000 * trades_won + trades_total) // (2 * trades_total) / 10 AS win_rate_cumulative,
    round((avg(100 * trades_won / trades_total) OVER last_ten)::DECIMAL(18, 10), 1)::DOUBLE AS win_rate_10_sma,
    round(recent_rate::DECIMAL(18, 10), 1)::DOUBLE AS win_rate_30_days
FROM days
WINDOW last_ten AS (PARTITION BY account_id ORDER BY exit_date ROWS 9 PRECEDING)
