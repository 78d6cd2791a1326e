-- uses: trade_figures
WITH weekly AS (
    SELECT sector, date_trunc('week', sell_datetime) AS monday, sum(profit)::DOUBLE AS profit
    FROM trade_figures JOIN stock_sectors ON stock_sectors.ticker = symbol
    WHERE closed AND year(sell_datetime) >= 1900
    GROUP BY ALL
)
SELECT a.sector AS sector_a, b.sector AS sector_b, count(*) AS weeks,
    CASE WHEN count(*) >= 3 AND min(a.profit) < max(a.profit) AND min(b.profit) < max(b.profit)
        THEN corr(a.profit, b.profit) END AS correlation
FROM weekly AS a JOIN weekly AS b ON a.monday = b.monday AND a.sector < b.sector
GROUP BY sector_a, sector_b
