-- uses: edits_with_rows as trades, trade_legs
SELECT DISTINCT trade_id, account_id, symbol, leg, sell_price::DECIMAL(8, 4) AS sell_price, initial_stop_loss, sector
FROM trade_legs LEFT JOIN stock_sectors ON stock_sectors.ticker = symbol
WHERE sell_amount > 0 AND sell_price < initial_stop_loss AND initial_stop_loss < entry_price
