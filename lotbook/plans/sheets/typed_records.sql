-- Types the relation named records, which the using statement provides.
WITH numbers AS (
    SELECT *,
        try_cast(
            regexp_extract(
                COLUMNS('^(trade_id|share_amount|entry_.*|initial_stop_loss|adr_percent|market_cap|portfolio_risk|sell_.*)$'),
                '^[ \t-\r]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[ \t-\r]*$', 1
            ) AS DECIMAL(38, 18)
        ) AS "n_\0"
    FROM records
), typed AS (
    SELECT *,
        try_cast(trunc(n_trade_id) AS BIGINT) AS t_trade_id,
        try_cast(trunc(COLUMNS('^n_(.*amount.*)$')) AS INT) AS "t_\1",
        try_cast(round(COLUMNS('^n_(.*price.*|initial_stop_loss|adr_percent|market_cap|portfolio_risk)$'), 4) AS DECIMAL(8, 4))
            AS "t_\1",
        CASE WHEN trunc(COLUMNS('^n_(.*date.*)$')) BETWEEN -693593 AND 2958465
            THEN DATE '1899-12-30' + trunc(COLUMNS('^n_(.*date.*)$'))::INT END AS "t_\1",
        CASE WHEN sell_datetime > '0' AND n_sell_datetime < 2958466
            THEN round(n_sell_datetime * 86400000000)::BIGINT END AS microseconds
    FROM numbers
)
SELECT COLUMNS('^(pull_id|sheet_id|row_no|fetched_at)$'),
    t_trade_id AS trade_id, account_id, ticker, t_share_amount AS share_amount, t_entry_date AS entry_date,
    COLUMNS('^t_(entry_price|initial_stop_loss|adr_percent|market_cap|portfolio_risk)$') AS "\1",
    t_sell_shares_price_1 AS sell_shares_price_1, t_sell_shares_amount_1 AS sell_shares_amount_1,
    t_sell_shares_date_1 AS sell_shares_date_1,
    t_sell_shares_price_2 AS sell_shares_price_2, t_sell_shares_amount_2 AS sell_shares_amount_2,
    t_sell_shares_date_2 AS sell_shares_date_2,
    t_sell_shares_price_3 AS sell_shares_price_3, t_sell_shares_amount_3 AS sell_shares_amount_3,
    t_sell_shares_date_3 AS sell_shares_date_3,
    trello_trade_review, setup_rating, setup_chart,
    CASE WHEN microseconds < 2958466 * 86400000000 THEN TIMESTAMP '1899-12-30' + to_microseconds(microseconds)
        ELSE TIMESTAMP '1970-01-01' END AS sell_datetime
FROM typed
