-- The last sound row of each stock and day.
SELECT nullif(translate(trim(ticker, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS symbol,
    quote_date, low_price, high_price, close_price
FROM stock_quotes
WHERE symbol IS NOT NULL AND year(quote_date) >= 1900
    AND 0 < low_price AND low_price <= close_price AND close_price <= high_price
QUALIFY row_number() OVER (PARTITION BY symbol, quote_date ORDER BY quote_id DESC) = 1
