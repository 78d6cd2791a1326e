SELECT count(*) AS tickers_at_date
FROM trades
WHERE ticker IS NOT NULL AND entry_date <= DATE '2021-11-08' AND sell_shares_date_3 >= DATE '2021-11-08'
