-- uses: parsed_pulls
-- The records of all usable pulls.
SELECT pull_id, row_no::INT AS row_no, sheet_id, account_id, fetched_at, len(c)::INT AS cell_count,
    c[1] AS trade_id, c[2] AS _2, c[3] AS ticker, c[4] AS share_amount, c[5] AS _5, c[6] AS entry_date,
    c[7] AS entry_price, c[8] AS initial_stop_loss, c[9] AS _9, c[10] AS adr_percent, c[11] AS _11,
    c[12] AS market_cap, c[13] AS _13, c[14] AS portfolio_risk,
    c[15] AS sell_shares_price_1, c[16] AS sell_shares_amount_1, c[17] AS _17, c[18] AS sell_shares_date_1,
    c[19] AS sell_shares_price_2, c[20] AS sell_shares_amount_2, c[21] AS _21, c[22] AS sell_shares_date_2,
    c[23] AS sell_shares_price_3, c[24] AS sell_shares_amount_3, c[25] AS _25, c[26] AS sell_shares_date_3,
    c[27] AS _27, c[28] AS _28, c[29] AS _29, c[30] AS _30, c[31] AS trello_trade_review, c[32] AS setup_rating,
    c[33] AS setup_chart, c[34] AS _34, c[35] AS sell_datetime
FROM (
    SELECT *, json_extract_string(cells, '$[*]') AS c
    FROM (
        SELECT pull_id, sheet_id, account_id, fetched_at, unnest(sheet) AS cells,
            generate_subscripts(sheet, 1) - 1 AS row_no
        FROM parsed_pulls
    )
)
WHERE row_no > 0
