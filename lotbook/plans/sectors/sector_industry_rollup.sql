-- uses: trade_figures
SELECT ['industry', 'sector', 'total'][1 + grouping(sector) + grouping(industry)] AS grain, sector, industry,
    count(*) AS trades, count(DISTINCT account_id) AS accounts, count(*) FILTER (t.profit > 0) AS trades_won,
    (2000 * trades_won + trades) // (2 * trades) / 10 AS win_rate, sum(t.profit)::BIGINT AS profit
FROM trade_figures AS t LEFT JOIN stock_sectors ON stock_sectors.ticker = symbol
WHERE closed
GROUP BY ROLLUP (sector, industry)
HAVING count(*) > 0
