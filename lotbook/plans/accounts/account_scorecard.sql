-- uses: trade_figures
SELECT account_id, count(*) FILTER (NOT closed) AS open_trades, count(*) FILTER (closed) AS closed_trades,
    count(*) FILTER (closed AND t.profit > 0) AS wins,
    (2000 * wins + closed_trades) // nullif(2 * closed_trades, 0) / 10 AS win_rate,
    coalesce(sum(t.profit) FILTER (closed), 0)::BIGINT AS profit,
    coalesce(sum(t.profit) FILTER (closed AND t.profit > 0), 0) / nullif(-sum(t.profit) FILTER (closed AND t.profit <= 0), 0)
        AS profit_factor,
    avg(t.profit) FILTER (closed AND t.profit > 0) AS mean_win,
    avg(t.profit) FILTER (closed AND t.profit <= 0) AS mean_loss,
    avg(risk_reward) FILTER (closed) AS expectancy
FROM trade_figures AS t
GROUP BY account_id
