-- uses: trade_figures
WITH losses AS (
    SELECT row_number() OVER () AS loss_no, * FROM trade_figures WHERE closed AND profit < 0 AND exited >= entered
)
SELECT losses.trade_id, account_id, symbol, losses.exited AS exit_date, losses.profit AS loss, count(*) AS rebuys,
    min(rebuy.entered) AS first_rebuy_date, sum(rebuy.profit)::BIGINT AS rebuy_profit
FROM losses JOIN trade_figures AS rebuy USING (account_id, symbol)
WHERE rebuy.entered - losses.exited BETWEEN 1 AND 30
GROUP BY loss_no, losses.trade_id, account_id, symbol, losses.exited, losses.profit
