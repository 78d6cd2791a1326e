-- uses: trade_figures
-- Three rows per trade, one for each leg.
SELECT trade_figures.*, leg,
    [sell_shares_date_1, sell_shares_date_2, sell_shares_date_3][leg] AS sell_date,
    [sell_shares_price_1, sell_shares_price_2, sell_shares_price_3][leg]::DECIMAL(20, 4) AS sell_price,
    [sell_shares_amount_1, sell_shares_amount_2, sell_shares_amount_3][leg] AS sell_amount,
    [profit_1, profit_2, profit_3][leg] AS leg_profit
FROM trade_figures, (VALUES (1), (2), (3)) AS legs (leg)
