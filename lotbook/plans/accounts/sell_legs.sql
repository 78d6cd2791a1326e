-- uses: trade_legs
SELECT trade_id, account_id, ticker, leg, sell_date, sell_price::DECIMAL(8, 4) AS sell_price, sell_amount,
    leg_profit AS partial_profit,
    (share_amount - coalesce(list_sum([sell_shares_amount_1, sell_shares_amount_2, sell_shares_amount_3][:leg]), 0))::BIGINT
        AS shares_left,
    CASE WHEN year(sell_date) >= 1900 THEN sell_date - entered END::INT AS days_held
FROM trade_legs
WHERE sell_price IS NOT NULL OR sell_amount IS NOT NULL
