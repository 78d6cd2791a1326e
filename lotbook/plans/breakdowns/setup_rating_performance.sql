-- uses: trade_figures
SELECT rating, count(*) AS trades, count(*) FILTER (t.profit > 0) AS trades_won,
    (2000 * trades_won + trades) // (2 * trades) / 10 AS win_rate, sum(t.profit)::BIGINT AS profit,
    avg(risk_reward) AS mean_risk_reward, median(risk_reward) AS median_risk_reward
FROM trade_figures AS t
WHERE closed
GROUP BY rating
