-- uses: trade_figures, daily_quotes, account_equity_curve
WITH held AS (
    SELECT account_id, symbol, market_day, entry_price::DECIMAL(20, 4) AS entry_price,
        share_amount::BIGINT
            - coalesce(CASE WHEN sell_shares_date_1 BETWEEN '1900-01-01' AND market_day THEN sell_shares_amount_1 END, 0)
            - coalesce(CASE WHEN sell_shares_date_2 BETWEEN '1900-01-01' AND market_day THEN sell_shares_amount_2 END, 0)
            - coalesce(CASE WHEN sell_shares_date_3 BETWEEN '1900-01-01' AND market_day THEN sell_shares_amount_3 END, 0)
            AS shares
    FROM trade_figures
    JOIN (SELECT DISTINCT quote_date AS market_day FROM daily_quotes WHERE quote_date <= '2022-12-31')
        ON entered <= market_day AND market_day < IF(closed, exited, DATE '9999-12-31')
), priced AS (
    SELECT held.*, CASE WHEN entry_price IS NOT NULL AND market_day - quote_date <= 7 THEN close_price END AS price
    FROM held ASOF LEFT JOIN daily_quotes ON held.symbol = daily_quotes.symbol AND market_day >= quote_date
    WHERE shares > 0
), days AS (
    SELECT account_id, market_day, count(*) AS positions, count(*) - count(price) AS unpriced,
        coalesce(sum(shares * price), 0)::DECIMAL(28, 4) AS market_value,
        coalesce(sum(shares * (price - entry_price)), 0)::DECIMAL(28, 4) AS unrealized_profit
    FROM priced
    GROUP BY ALL
)
SELECT days.*, coalesce(running_profit, 0) AS realized_profit,
    (unrealized_profit + realized_profit)::DECIMAL(28, 4) AS total_profit
FROM days ASOF LEFT JOIN account_equity_curve AS curve ON days.account_id = curve.account_id AND market_day >= sell_date
