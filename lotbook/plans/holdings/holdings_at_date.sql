-- uses: trade_figures
WITH held AS (
    SELECT account_id, symbol, entry_price::DECIMAL(20, 4) AS price, initial_stop_loss, entered,
        share_amount::BIGINT
            - coalesce(CASE WHEN sell_shares_date_1 BETWEEN '1900-01-01' AND '2021-11-08' THEN sell_shares_amount_1 END, 0)
            - coalesce(CASE WHEN sell_shares_date_2 BETWEEN '1900-01-01' AND '2021-11-08' THEN sell_shares_amount_2 END, 0)
            - coalesce(CASE WHEN sell_shares_date_3 BETWEEN '1900-01-01' AND '2021-11-08' THEN sell_shares_amount_3 END, 0)
            AS shares
    FROM trade_figures
    WHERE entered <= '2021-11-08' AND (NOT closed OR exited > '2021-11-08')
)
SELECT account_id, symbol, count(*) AS open_trades, sum(shares)::BIGINT AS shares_left,
    sum(shares * price)::DECIMAL(28, 4) AS cost, sum(shares * (price - initial_stop_loss))::DECIMAL(28, 4) AS open_risk,
    min(entered) AS oldest_entry
FROM held
WHERE shares > 0
GROUP BY ALL
