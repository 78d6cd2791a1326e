-- uses: trade_figures
SELECT least(greatest(floor(risk_reward * 2) / 2, -3), 10)::DECIMAL(3, 1) AS band, count(*) AS trades,
    sum(profit)::BIGINT AS profit, sum(count(*)) OVER (ORDER BY band) / sum(count(*)) OVER () AS cumulative_share
FROM trade_figures
WHERE closed AND money_at_risk > 0
GROUP BY band
