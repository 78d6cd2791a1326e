-- uses: trade_figures
WITH active AS (
    SELECT account_id, date_trunc('month', sell_datetime) AS first_day, count(*) AS n, sum(profit)::BIGINT AS earned
    FROM trade_figures
    WHERE closed AND year(sell_datetime) >= 1900
    GROUP BY ALL
), months AS (
    SELECT account_id, unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day
    FROM active
    GROUP BY account_id
)
SELECT account_id, strftime(first_day, '%Y-%m') AS month_of_date, coalesce(n, 0) AS trades, coalesce(earned, 0) AS profit,
    (sum(profit) OVER (PARTITION BY account_id, year(first_day) ORDER BY first_day))::BIGINT AS profit_year_to_date,
    (sum(profit) OVER (PARTITION BY account_id ORDER BY first_day))::BIGINT AS profit_to_date,
    rank() OVER (PARTITION BY first_day ORDER BY profit DESC) AS month_rank
FROM months LEFT JOIN active USING (account_id, first_day)
