-- uses: trade_legs
-- Valid purchases and sales, and the shares that closed trades have left.
WITH booked AS (
    SELECT *,
        IF(entered IS NOT NULL AND entry_price > 0, greatest(share_amount, 0), 0)::BIGINT AS purchased,
        [
            IF(sell_shares_date_1 >= entered AND sell_shares_price_1 > 0, greatest(sell_shares_amount_1, 0), 0),
            IF(sell_shares_date_2 >= entered AND sell_shares_price_2 > 0, greatest(sell_shares_amount_2, 0), 0),
            IF(sell_shares_date_3 >= entered AND sell_shares_price_3 > 0, greatest(sell_shares_amount_3, 0), 0)
        ] AS amounts
    FROM trade_legs
    WHERE symbol IS NOT NULL
)
SELECT account_id, symbol, entry_price::DECIMAL(20, 4) AS entry_price, entry_date AS day,
    entry_price::DECIMAL(20, 4) AS price, 'purchase' AS kind, purchased AS shares, 0::BIGINT AS own
FROM booked WHERE leg = 1 AND purchased > 0
UNION ALL
SELECT account_id, symbol, coalesce(entry_price, 0), sell_date, sell_price, 'sale', sell_amount,
    (least(purchased, list_sum(amounts[:leg])) - least(purchased, list_sum(amounts[:leg]) - amounts[leg]))::BIGINT
FROM booked WHERE year(sell_date) >= 1900 AND sell_price > 0 AND sell_amount > 0
UNION ALL
SELECT account_id, symbol, entry_price, greatest(entered, sell_shares_date_1, sell_shares_date_2, sell_shares_date_3),
    entry_price, 'left', (purchased - list_sum(amounts))::BIGINT, 0
FROM booked WHERE leg = 1 AND closed AND purchased > list_sum(amounts)
