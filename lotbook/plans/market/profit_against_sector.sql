-- uses: trade_figures, daily_quotes
WITH listed AS (
    SELECT ticker AS symbol, arg_min(sector, stock_id) AS sector FROM stock_sectors GROUP BY ticker
), moves AS (
    SELECT sector, quote_date, avg(factor) AS factor
    FROM (
        SELECT *, close_price::DOUBLE / lag(close_price::DOUBLE) OVER (PARTITION BY symbol ORDER BY quote_date) AS factor
        FROM daily_quotes
    ) JOIN listed USING (symbol)
    GROUP BY ALL
), used AS (
    SELECT account_id, sector, profit, share_amount * entry_price::DECIMAL(20, 4) AS cost,
        (SELECT coalesce(product(factor), 1) FROM moves
            WHERE moves.sector = listed.sector AND quote_date > entered AND quote_date <= exited) AS growth
    FROM trade_figures JOIN listed USING (symbol)
    WHERE closed AND share_amount > 0 AND entry_price > 0 AND entered <= exited
)
SELECT account_id, sector, count(*) AS trades, sum(cost)::DECIMAL(28, 4) AS total_cost, sum(profit)::BIGINT AS profit,
    sum(cost::DOUBLE * (growth - 1)) AS sector_profit
FROM used
GROUP BY ALL
