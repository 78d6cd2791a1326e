-- uses: trade_legs
SELECT *, greatest(max(running_profit) OVER (PARTITION BY account_id ORDER BY sell_date), 0) AS peak_profit,
    peak_profit - running_profit AS drawdown
FROM (
    SELECT account_id, sell_date, count(*) AS sale_count, sum(leg_profit)::BIGINT AS day_profit,
        (sum(sum(leg_profit)) OVER (PARTITION BY account_id ORDER BY sell_date))::BIGINT AS running_profit
    FROM trade_legs
    WHERE sell_price IS NOT NULL AND sell_amount IS NOT NULL AND entry_price IS NOT NULL AND year(sell_date) >= 1900
    GROUP BY account_id, sell_date
)
