-- uses: trade_figures, daily_quotes
WITH followed AS (
    SELECT number, account_id, profit, share_amount, entry_price, initial_stop_loss, quote_date, close_price,
        greatest(entry_price, max(close_price) OVER (
            PARTITION BY number ORDER BY quote_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )) AS peak
    FROM (SELECT *, row_number() OVER () AS number FROM trade_figures) JOIN daily_quotes USING (symbol)
    WHERE closed AND share_amount > 0 AND 0 < initial_stop_loss AND initial_stop_loss < entry_price
        AND quote_date > entry_date
    QUALIFY min(quote_date) OVER (PARTITION BY number) <= entry_date + 7
), exits AS (
    SELECT number, account_id, profit, share_amount, entry_price, trail_percent,
        arg_min(close_price, quote_date)
            FILTER (close_price < initial_stop_loss OR 100 * close_price < (100 - trail_percent) * peak) AS stopped_at,
        (coalesce(stopped_at, arg_max(close_price, quote_date)) - entry_price::DECIMAL(20, 4)) * share_amount AS earned
    FROM followed, (VALUES (5), (10), (20)) AS trails (trail_percent)
    GROUP BY number, account_id, profit, share_amount, entry_price, trail_percent
)
SELECT account_id, trail_percent, count(*) AS trades, count(stopped_at) AS stopped,
    count(*) FILTER (earned > profit) AS improved, sum(earned)::DECIMAL(28, 4) AS rule_profit,
    sum(profit)::BIGINT AS logged_profit
FROM exits
GROUP BY ALL
