-- uses: trade_figures
SELECT year(exited)::INT AS exit_year, profit > 0 AS won, count(*) AS trades, avg(exited - entered) AS mean_days,
    quantile_cont(exited - entered, 0.25) AS p25_days, quantile_cont(exited - entered, 0.5) AS median_days,
    quantile_cont(exited - entered, 0.75) AS p75_days, quantile_cont(exited - entered, 0.95) AS p95_days,
    max(exited - entered)::INT AS max_days
FROM trade_figures
WHERE closed AND exited >= entered
GROUP BY exit_year, won
