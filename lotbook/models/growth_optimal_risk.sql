-- uses: trade_figures
WITH tried AS (
    SELECT account_id, step, count(*) AS trades,
        avg(ln(greatest(1 + step * risk_reward / 10000, 1e-300))) AS log_growth
    FROM trade_figures, range(10001) AS steps (step)
    WHERE closed AND money_at_risk > 0
    GROUP BY account_id, step
    HAVING min(10000 * money_at_risk + step * profit) > 0
)
SELECT account_id, trades, (step / 10000)::DECIMAL(5, 4) AS best_fraction, exp(log_growth) AS growth_per_trade
FROM tried
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY round(log_growth, 14) DESC, step) = 1
