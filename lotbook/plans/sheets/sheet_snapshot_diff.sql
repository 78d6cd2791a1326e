-- uses: parsed_pulls, typed_pull_records
WITH chain AS (
    SELECT pull_id, sheet_id, lag(pull_id) OVER (PARTITION BY sheet_id ORDER BY fetched_at, pull_id) AS previous_pull_id
    FROM parsed_pulls
    WHERE sheet IS NOT NULL
), states AS (
    SELECT pull_id, trade_id,
        [*COLUMNS(* EXCLUDE (pull_id, row_no, sheet_id, fetched_at, account_id, trade_id))] AS cells
    FROM (
        SELECT pull_id, row_no, sheet_id, fetched_at, account_id, trade_id,
            COLUMNS(* EXCLUDE (pull_id, row_no, sheet_id, fetched_at, account_id, trade_id))::VARCHAR
        FROM typed_pull_records
        WHERE trade_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY pull_id, trade_id ORDER BY row_no DESC) = 1
    )
), newer AS (
    SELECT chain.*, trade_id, cells AS new_cells FROM chain JOIN states USING (pull_id)
), older AS (
    SELECT chain.*, trade_id, cells AS old_cells FROM chain JOIN states ON states.pull_id = previous_pull_id
)
SELECT pull_id, trade_id, sheet_id, coalesce(newer.previous_pull_id, older.previous_pull_id) AS previous_pull_id,
    CASE WHEN old_cells IS NULL THEN 'added' WHEN new_cells IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    CASE WHEN change_kind = 'changed' THEN array_to_string(list_filter(
        ['ticker', 'share_amount', 'entry_date', 'entry_price', 'initial_stop_loss', 'adr_percent', 'market_cap',
         'portfolio_risk', 'sell_shares_price_1', 'sell_shares_amount_1', 'sell_shares_date_1', 'sell_shares_price_2',
         'sell_shares_amount_2', 'sell_shares_date_2', 'sell_shares_price_3', 'sell_shares_amount_3',
         'sell_shares_date_3', 'trello_trade_review', 'setup_rating', 'setup_chart', 'sell_datetime'],
        lambda name, i: old_cells[i] IS DISTINCT FROM new_cells[i]
    ), ',') END AS changed_columns
FROM newer FULL JOIN older USING (pull_id, trade_id, sheet_id)
WHERE old_cells IS DISTINCT FROM new_cells
