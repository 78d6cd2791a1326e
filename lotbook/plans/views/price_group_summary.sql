-- uses: trade_figures
SELECT price_group AS stock_price_group, count(*) AS count_trades, sum(profit)::BIGINT AS sum_profits_in_dollar,
    round(avg(profit / nullif(money_at_risk, 0))::DECIMAL(30, 10), 2)::DOUBLE AS avg_risk_reward_ratio
FROM trade_figures
GROUP BY ALL
