-- uses: trade_figures
WITH standings AS (
    SELECT account_id, year(sell_datetime) AS close_year,
        (1 + 5 * (rank() OVER (PARTITION BY close_year ORDER BY sum(profit) / sum(money_at_risk)) - 1)
            // count(*) OVER (PARTITION BY close_year))::INT AS rank_group
    FROM trade_figures
    WHERE closed AND money_at_risk > 0 AND year(sell_datetime) >= 1900
    GROUP BY account_id, close_year
    HAVING count(*) >= 5
)
SELECT earlier.rank_group, later.rank_group AS next_rank_group, count(*) AS account_years,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier.rank_group) AS share
FROM standings AS earlier
JOIN standings AS later ON later.account_id = earlier.account_id AND later.close_year = earlier.close_year + 1
GROUP BY earlier.rank_group, later.rank_group
