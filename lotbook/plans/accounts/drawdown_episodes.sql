-- uses: account_equity_curve
SELECT account_id, min(sell_date) AS start_date, count(*) AS sell_days, max(drawdown) AS depth,
    first(sell_date ORDER BY drawdown DESC, sell_date) AS trough_date, recovery_date
FROM (
    SELECT *,
        min(sell_date) FILTER (drawdown = 0) OVER (PARTITION BY account_id ORDER BY sell_date DESC) AS recovery_date
    FROM account_equity_curve
)
WHERE drawdown > 0
GROUP BY account_id, recovery_date
