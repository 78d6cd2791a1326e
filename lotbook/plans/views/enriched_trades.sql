-- uses: trade_figures
SELECT trade_id, account_id, ticker, NOT closed AS position_open, share_amount,
    round(share_amount * entry_price::DECIMAL(20, 4))::BIGINT AS purchase_price_total,
    entry_date, entry_price, initial_stop_loss, stop_distance AS stop_loss_distance, adr_percent,
    stop_width AS sl_dist_adr_ratio, market_cap, cap_group, portfolio_risk,
    coalesce(sell_shares_price_1, 0)::DECIMAL(8, 4) AS sell_shares_price_1,
    coalesce(sell_shares_amount_1, 0) AS sell_shares_amount_1, sell_shares_date_1, profit_1 AS partial_profit_1,
    coalesce(sell_shares_price_2, 0)::DECIMAL(8, 4) AS sell_shares_price_2,
    coalesce(sell_shares_amount_2, 0) AS sell_shares_amount_2, sell_shares_date_2, profit_2 AS partial_profit_2,
    coalesce(sell_shares_price_3, 0)::DECIMAL(8, 4) AS sell_shares_price_3,
    coalesce(sell_shares_amount_3, 0) AS sell_shares_amount_3, sell_shares_date_3, profit_3 AS partial_profit_3,
    money_at_risk, profit / nullif(money_at_risk, 0) AS risk_reward_ratio, profit AS profit_total,
    trello_trade_review, setup_rating, setup_chart, sell_datetime
FROM trade_figures
