SELECT *
FROM trades
WHERE sell_datetime IS DISTINCT FROM TIMESTAMP '1970-01-01' AND trello_trade_review <> 'yes'
    AND entry_date >= DATE '2021-11-01' AND entry_date < DATE '2021-12-01'
