-- uses: trade_figures, account_equity_curve
WITH runs AS (
    SELECT account_id, sell_date,
        count(*) FILTER (day_profit < 0) OVER (PARTITION BY account_id, run ORDER BY sell_date) AS run_length
    FROM (
        SELECT *, count(*) FILTER (day_profit >= 0) OVER (PARTITION BY account_id ORDER BY sell_date) AS run
        FROM account_equity_curve
    )
)
SELECT least(coalesce(run_length, 0), 5)::INT AS losing_days, count(*) AS trades,
    count(*) FILTER (profit > 0) AS trades_won, (2000 * trades_won + count(*)) // (2 * count(*)) / 10 AS win_rate,
    sum(profit)::BIGINT AS profit, avg(portfolio_risk) AS mean_risk
FROM (FROM trade_figures WHERE closed AND entered IS NOT NULL) AS entries
ASOF LEFT JOIN runs ON entries.account_id = runs.account_id AND entered > sell_date
GROUP BY losing_days
