-- uses: dated_positions
WITH used AS (
    SELECT account_id, entered, exit_date, share_amount * entry_price::DECIMAL(20, 4) AS cost,
        coalesce(sector, 'unknown') AS sector
    FROM dated_positions LEFT JOIN stock_sectors ON stock_sectors.ticker = symbol
    WHERE share_amount > 0 AND entry_price > 0
), held AS (
    SELECT account_id, month_end, sector, count(*) AS n, sum(cost) AS cost
    FROM used JOIN (SELECT DISTINCT last_day(entered) AS month_end FROM used)
        ON month_end BETWEEN entered AND coalesce(exit_date, month_end)
    GROUP BY ALL
)
SELECT account_id, month_end, sum(n)::BIGINT AS positions, sum(cost)::DECIMAL(28, 4) AS total_cost,
    first(sector ORDER BY cost DESC, sector) AS top_sector, max(cost) / sum(cost) AS top_share
FROM held
GROUP BY account_id, month_end
