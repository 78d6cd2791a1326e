-- uses: trade_figures
WITH held AS (
    SELECT * FROM trade_figures WHERE closed AND symbol IS NOT NULL AND entered <= exited
), starts AS (
    SELECT DISTINCT account_id, symbol, entered AS start_date
    FROM held AS one
    WHERE NOT EXISTS (
        SELECT 1 FROM held AS other
        WHERE other.account_id = one.account_id AND other.symbol = one.symbol
            AND other.entered < one.entered AND other.exited >= one.entered
    )
)
SELECT held.account_id, held.symbol, start_date, max(exited) AS end_date, count(*) AS trades, sum(profit)::BIGINT AS profit
FROM held ASOF JOIN starts ON held.account_id = starts.account_id AND held.symbol = starts.symbol AND entered >= start_date
GROUP BY ALL
