-- uses: trade_figures
SELECT account_id, symbol, count(*) AS open_trades, sum(share_amount - sold)::BIGINT AS shares_left,
    sum((share_amount - sold) * entry_price::DECIMAL(20, 4))::DECIMAL(28, 4) AS cost,
    sum((share_amount - sold) * (entry_price::DECIMAL(20, 4) - initial_stop_loss))::DECIMAL(28, 4) AS open_risk,
    min(entered) AS oldest_entry
FROM trade_figures
WHERE NOT closed AND share_amount > sold
GROUP BY account_id, symbol
