-- uses: trade_figures, daily_quotes
SELECT trade_id, account_id, held.symbol, entry_date, count(quote_date) AS quote_days,
    max(high_price) AS highest_price, first(quote_date ORDER BY high_price DESC, quote_date) AS highest_on,
    min(low_price) AS lowest_price, first(quote_date ORDER BY low_price, quote_date) AS lowest_on,
    (highest_price - entry_price)::DOUBLE / risk AS run_for, (entry_price - lowest_price)::DOUBLE / risk AS run_against,
    min(quote_date) FILTER (low_price <= initial_stop_loss) AS stop_touched_on
FROM (
    SELECT *, row_number() OVER () AS number,
        CASE WHEN entry_price > initial_stop_loss THEN (entry_price - initial_stop_loss)::DOUBLE END AS risk
    FROM trade_figures
) AS held
LEFT JOIN daily_quotes ON held.symbol = daily_quotes.symbol
    AND quote_date BETWEEN entered AND IF(closed, exited, DATE '2022-12-31')
GROUP BY number, trade_id, account_id, held.symbol, entry_date, entry_price, risk
