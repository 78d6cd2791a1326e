-- uses: judged_cells
WITH placed AS (
    SELECT *, list_position(
        ['trade_id', 'ticker', 'share_amount', 'entry_date', 'entry_price', 'initial_stop_loss', 'adr_percent',
         'market_cap', 'portfolio_risk', 'sell_shares_price_1', 'sell_shares_amount_1', 'sell_shares_date_1',
         'sell_shares_price_2', 'sell_shares_amount_2', 'sell_shares_date_2', 'sell_shares_price_3',
         'sell_shares_amount_3', 'sell_shares_date_3', 'sell_datetime'], column_name) AS place
    FROM judged_cells
), faults AS (
    SELECT sheet_id, row_no, max(trunc(number)) FILTER (place = 1) AS id,
        bool_and(outcome = 'blank') FILTER (place BETWEEN 2 AND 5) AS is_empty,
        arg_min(column_name, place) FILTER (outcome IN ('non_number', 'out_of_range')) AS bad,
        arg_min(column_name, place) FILTER (outcome = 'blank' AND place <= 5) AS missing
    FROM placed
    GROUP BY sheet_id, row_no
)
SELECT sheet_id, row_no,
    CASE WHEN is_empty THEN 'empty' WHEN bad IS NOT NULL THEN 'bad_cell' WHEN missing IS NOT NULL THEN 'incomplete'
        WHEN row_no > min(row_no) FILTER (coalesce(bad, missing) IS NULL) OVER (PARTITION BY sheet_id, id)
        THEN 'repeated_id' ELSE 'loaded' END AS status,
    CASE WHEN NOT is_empty THEN coalesce(bad, missing) END AS bad_column
FROM faults
