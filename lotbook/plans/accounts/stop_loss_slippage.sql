-- uses: trade_legs
SELECT account_id, count(*) AS losing_sales, count(*) FILTER (sell_price < initial_stop_loss) AS breaches,
    sum(greatest(initial_stop_loss - sell_price, 0) * sell_amount)::DECIMAL(28, 4) AS slippage,
    max((initial_stop_loss - sell_price) / (entry_price - initial_stop_loss)) FILTER (sell_price < initial_stop_loss)
        AS worst_overshoot
FROM trade_legs
WHERE 0 < initial_stop_loss AND initial_stop_loss < entry_price AND sell_amount > 0 AND sell_price < entry_price
GROUP BY account_id
