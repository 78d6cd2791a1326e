-- uses: trade_figures
SELECT account_id, CASE WHEN profit > 0 THEN 'best' ELSE 'worst' END AS side,
    row_number() OVER (PARTITION BY account_id, side ORDER BY abs(profit) DESC, trade_id NULLS LAST, ticker NULLS LAST)::INT
        AS place,
    trade_id, ticker, profit
FROM trade_figures
WHERE closed AND profit <> 0
QUALIFY place <= 3
