-- uses: trade_figures, trade_legs
FROM (
    SELECT symbol, entry_date AS price_date, entry_price AS price, share_amount AS amount FROM trade_figures
    UNION ALL
    SELECT symbol, sell_date, sell_price, sell_amount FROM trade_legs
)
WHERE symbol IS NOT NULL AND year(price_date) >= 1900 AND price > 0 AND amount > 0
