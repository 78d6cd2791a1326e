-- uses: stream_trade_upserts as trades, trade_figures
SELECT account_id, close_month AS month_of_date, count(*) AS trades, sum(profit)::BIGINT AS sum_profit_per_month
FROM trade_figures
WHERE closed
GROUP BY ALL
