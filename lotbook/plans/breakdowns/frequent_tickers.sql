-- uses: trade_figures
SELECT year(entered)::INT AS entry_year, symbol, count(*) AS estimated_trades,
    (sum(count(*)) OVER (PARTITION BY entry_year))::BIGINT AS year_trades
FROM trade_figures
WHERE symbol IS NOT NULL AND entered IS NOT NULL
GROUP BY entry_year, symbol
QUALIFY 200 * estimated_trades >= year_trades
