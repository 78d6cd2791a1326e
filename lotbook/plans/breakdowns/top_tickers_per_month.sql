-- uses: trade_figures
WITH placed AS (
    SELECT date_trunc('month', sell_datetime) AS first_day, symbol, count(*) AS trades, sum(profit)::BIGINT AS earned,
        row_number() OVER (PARTITION BY first_day ORDER BY sum(profit) DESC, symbol)::INT AS place
    FROM trade_figures
    WHERE closed AND symbol IS NOT NULL AND year(sell_datetime) >= 1900
    GROUP BY first_day, symbol
    QUALIFY place <= 10
)
SELECT strftime(now.first_day, '%Y-%m') AS month_of_date, now.place, now.symbol, now.trades, now.earned AS profit,
    earlier.place AS previous_place
FROM placed AS now
LEFT JOIN placed AS earlier ON earlier.symbol = now.symbol AND earlier.first_day = now.first_day - INTERVAL 1 MONTH
