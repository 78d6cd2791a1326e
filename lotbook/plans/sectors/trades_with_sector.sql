WITH named AS (
    SELECT *,
        nullif(translate(trim(ticker, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS symbol
    FROM trades
)
SELECT named.*, stock_id, sector, industry
FROM named LEFT JOIN stock_sectors ON stock_sectors.ticker = symbol
