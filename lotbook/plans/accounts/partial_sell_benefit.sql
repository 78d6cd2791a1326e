-- uses: trade_figures
WITH early AS (
    SELECT account_id, sell_shares_price_3::DECIMAL(20, 4) AS exit_price,
        CASE WHEN sell_shares_price_1 IS NOT NULL AND sell_shares_amount_1 > 0 THEN sell_shares_amount_1 END AS first_part,
        CASE WHEN sell_shares_price_2 IS NOT NULL AND sell_shares_amount_2 > 0 THEN sell_shares_amount_2 END AS second_part,
        coalesce((sell_shares_price_1 - exit_price) * first_part, 0)
            + coalesce((sell_shares_price_2 - exit_price) * second_part, 0) AS benefit
    FROM trade_figures
    WHERE closed AND sell_shares_price_3 IS NOT NULL
)
SELECT account_id, count(*) AS trades, count(*) FILTER (benefit > 0) AS helped, count(*) FILTER (benefit < 0) AS hurt,
    (coalesce(sum(first_part), 0) + coalesce(sum(second_part), 0))::BIGINT AS shares_sold_early,
    sum(benefit)::DECIMAL(28, 4) AS total_benefit
FROM early
WHERE coalesce(first_part, second_part) IS NOT NULL
GROUP BY account_id
