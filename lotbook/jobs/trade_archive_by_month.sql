-- uses: trade_figures
SELECT CASE WHEN closed THEN coalesce(t.close_month, 'unknown') ELSE 'open' END AS close_month, count(*) AS trades,
    count(DISTINCT account_id) AS accounts, sum(profit)::BIGINT AS profit
FROM trade_figures AS t
GROUP BY 1
