-- uses: trade_figures, fills, daily_quotes
WITH closes AS (
    SELECT symbol, max(quote_date) AS quote_date, arg_max(close_price, quote_date) AS close_price
    FROM daily_quotes WHERE quote_date BETWEEN '2022-12-24' AND '2022-12-31' GROUP BY symbol
), last_fills AS (
    SELECT symbol, max(price_date) AS fill_date, count(*)::INT AS n,
        list(price ORDER BY price)[(n + 1) // 2] AS lower_middle, list(price ORDER BY price)[n // 2 + 1] AS upper_middle
    FROM (
        FROM fills WHERE price_date <= '2022-12-31'
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY price_date DESC, amount DESC, price) <= 5
    )
    GROUP BY symbol
)
SELECT trade_id, account_id, symbol, share_amount - sold AS shares_left, entry_price, initial_stop_loss,
    coalesce(quote_date, fill_date) AS price_date,
    coalesce(close_price, CASE WHEN entry_price < lower_middle THEN lower_middle
        WHEN entry_price < upper_middle THEN entry_price ELSE upper_middle END)::DECIMAL(8, 4) AS last_price,
    ((last_price::DECIMAL(18, 4) - entry_price) * shares_left)::DECIMAL(28, 4) AS unrealized_profit,
    last_price < initial_stop_loss AS below_stop,
    CASE WHEN close_price IS NOT NULL THEN 'quote' WHEN n > 0 THEN 'fills' END AS price_source,
    IF(close_price IS NULL, n, NULL) AS fills, (DATE '2022-12-31' - price_date)::INT AS price_age_days
FROM trade_figures LEFT JOIN closes USING (symbol) LEFT JOIN last_fills USING (symbol)
WHERE NOT closed AND share_amount > sold
