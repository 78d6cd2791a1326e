-- uses: row_cells, cell_sources
-- The records with each kept cell taken from where its sheet holds it.
SELECT * FROM (
    SELECT sheet_id, row_no, account_id, column_name, cells[source] AS cell
    FROM (SELECT sheet_id, row_no, account_id, [*COLUMNS(* EXCLUDE (sheet_id, row_no, account_id))] AS cells FROM row_cells)
    JOIN cell_sources USING (sheet_id)
) PIVOT (first(cell) FOR column_name IN (
    trade_id, ticker, share_amount, entry_date, entry_price, initial_stop_loss, adr_percent, market_cap, portfolio_risk,
    sell_shares_price_1, sell_shares_amount_1, sell_shares_date_1,
    sell_shares_price_2, sell_shares_amount_2, sell_shares_date_2,
    sell_shares_price_3, sell_shares_amount_3, sell_shares_date_3,
    trello_trade_review, setup_rating, setup_chart, sell_datetime
))
