-- uses: trade_figures
SELECT trade_id, account_id, symbol, entry_date, entry_price,
    median(entry_price::DECIMAL(9, 5)) OVER peer_group AS median_price, count(*) OVER peer_group AS peers
FROM trade_figures
WHERE symbol IS NOT NULL AND entered IS NOT NULL AND entry_price > 0
WINDOW peer_group AS (PARTITION BY symbol, year(entered), quarter(entered))
QUALIFY peers >= 5 AND (entry_price > 3 * median_price OR 3 * entry_price < median_price)
