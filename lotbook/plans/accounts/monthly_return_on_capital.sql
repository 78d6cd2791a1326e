-- uses: share_movements
WITH moves AS (
    SELECT account_id, day, IF(kind = 'purchase', shares, 0) * entry_price AS invested,
        IF(kind = 'left', shares, own) * entry_price AS released, own * (price - entry_price) AS profit,
        IF(kind = 'purchase', 0, shares - own) AS unmatched, true AS is_real
    FROM share_movements
    UNION ALL
    -- An empty movement on the first of every month shows the capital that is carried into it.
    SELECT account_id,
        unnest(generate_series(date_trunc('month', min(day)), greatest(max(day), DATE '2022-12-31'), INTERVAL 1 MONTH))::DATE,
        0, 0, 0, 0, false
    FROM share_movements
    GROUP BY account_id
)
SELECT account_id, strftime(day, '%Y-%m') AS month_of_date, max(capital)::DECIMAL(28, 4) AS peak_capital,
    sum(profit)::DECIMAL(28, 4) AS realized_profit,
    100 * realized_profit::DOUBLE / nullif(peak_capital, 0)::DOUBLE AS return_percent,
    sum(unmatched)::BIGINT AS unmatched_shares
FROM (
    SELECT *, sum(invested - released) OVER (PARTITION BY account_id ORDER BY day)
        + sum(released) OVER (PARTITION BY account_id, day) AS capital
    FROM moves
)
GROUP BY account_id, month_of_date
HAVING bool_or(is_real) OR peak_capital > 0
