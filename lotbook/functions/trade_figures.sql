-- Every row of trades with the figures that most statements need.
SELECT *,
    profit_1 + profit_2 + profit_3 AS profit,
    CASE WHEN money_at_risk > 0 THEN (profit_1 + profit_2 + profit_3) / money_at_risk END AS risk_reward
FROM (
    SELECT *,
        sell_datetime IS DISTINCT FROM TIMESTAMP '1970-01-01' AS closed,
        coalesce(round((sell_shares_price_1::DECIMAL(20, 4) - entry_price) * sell_shares_amount_1), 0)::BIGINT AS profit_1,
        coalesce(round((sell_shares_price_2::DECIMAL(20, 4) - entry_price) * sell_shares_amount_2), 0)::BIGINT AS profit_2,
        coalesce(round((sell_shares_price_3::DECIMAL(20, 4) - entry_price) * sell_shares_amount_3), 0)::BIGINT AS profit_3,
        round((entry_price::DECIMAL(20, 4) - initial_stop_loss) * share_amount)::BIGINT AS money_at_risk,
        coalesce(sell_shares_amount_1, 0)::BIGINT + coalesce(sell_shares_amount_2, 0)
            + coalesce(sell_shares_amount_3, 0) AS sold,
        nullif(translate(trim(ticker, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS symbol,
        CASE WHEN trim(setup_rating, ' ') IN ('1', '2', '3', '4', '5') THEN setup_rating::INT END AS rating,
        CASE WHEN market_cap < 0.3 THEN 'Micro Cap' WHEN market_cap < 2 THEN 'Small Cap'
            WHEN market_cap < 10 THEN 'Mid Cap' WHEN market_cap < 200 THEN 'Large Cap'
            WHEN market_cap >= 200 THEN 'Mega Cap' END AS cap_group,
        CASE WHEN entry_price < 10 THEN 'less than 10$' WHEN entry_price >= 10 THEN 'greater than 10$' END AS price_group,
        CASE WHEN entry_date >= DATE '1900-01-01' THEN entry_date END AS entered,
        CASE WHEN sell_shares_date_3 >= DATE '1900-01-01' THEN sell_shares_date_3 END AS exited,
        strftime(sell_datetime, '%Y-%m') AS close_month,
        -- Quotients are rounded on whole numbers, because DuckDB divides decimals as doubles.
        ((entry_price::DECIMAL(20, 4) - initial_stop_loss) * 10000)::HUGEINT AS gap_units,
        nullif((initial_stop_loss::DECIMAL(20, 4) * 10000)::HUGEINT, 0) AS stop_units,
        nullif((adr_percent::DECIMAL(20, 4) * 10000)::HUGEINT, 0) AS adr_units,
        sign(gap_units * stop_units) * ((2000 * abs(gap_units) + abs(stop_units)) // (2 * abs(stop_units))) / 1000
            AS stop_distance,
        sign(gap_units * stop_units * adr_units)
            * ((2000000 * abs(gap_units) + abs(stop_units * adr_units)) // (2 * abs(stop_units * adr_units))) / 100
            AS stop_width
    FROM trades
)
