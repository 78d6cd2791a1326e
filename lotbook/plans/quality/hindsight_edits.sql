WITH versions AS (
    SELECT DISTINCT edit_id, edited_at, edit_kind, trade_id, IF(edit_id IS NULL, NULL, account_id) AS account_id, {
        ticker: ticker, share_amount: share_amount, entry_date: entry_date, entry_price: entry_price,
        initial_stop_loss: initial_stop_loss, portfolio_risk: portfolio_risk, setup_rating: setup_rating,
        closed: sell_datetime IS DISTINCT FROM TIMESTAMP '1970-01-01' AND edit_kind IS DISTINCT FROM 'delete',
        profit: coalesce(round((sell_shares_price_1::DECIMAL(20, 4) - entry_price) * sell_shares_amount_1), 0)
            + coalesce(round((sell_shares_price_2::DECIMAL(20, 4) - entry_price) * sell_shares_amount_2), 0)
            + coalesce(round((sell_shares_price_3::DECIMAL(20, 4) - entry_price) * sell_shares_amount_3), 0),
        risk: round((entry_price::DECIMAL(20, 4) - initial_stop_loss) * share_amount)
    } AS later
    FROM (FROM trade_edits UNION ALL BY NAME FROM trades)
    WHERE trade_id IS NOT NULL
), pairs AS (
    SELECT *, lag(later) OVER (PARTITION BY trade_id ORDER BY edited_at NULLS FIRST, edit_id) AS earlier
    FROM (FROM versions QUALIFY count(*) OVER (PARTITION BY trade_id, edit_id) = 1)
)
SELECT edit_id, trade_id, account_id, edited_at,
    concat_ws(',',
        IF(earlier.ticker IS DISTINCT FROM later.ticker, 'ticker', NULL),
        IF(earlier.share_amount IS DISTINCT FROM later.share_amount, 'share_amount', NULL),
        IF(earlier.entry_date IS DISTINCT FROM later.entry_date, 'entry_date', NULL),
        IF(earlier.entry_price IS DISTINCT FROM later.entry_price, 'entry_price', NULL),
        IF(earlier.initial_stop_loss IS DISTINCT FROM later.initial_stop_loss, 'initial_stop_loss', NULL),
        IF(earlier.portfolio_risk IS DISTINCT FROM later.portfolio_risk, 'portfolio_risk', NULL),
        IF(earlier.setup_rating IS DISTINCT FROM later.setup_rating, 'setup_rating', NULL)
    ) AS changed_columns,
    (later.profit - earlier.profit)::BIGINT AS profit_change, (later.risk - earlier.risk)::BIGINT AS risk_change
FROM pairs
WHERE earlier.closed AND edit_kind <> 'delete' AND changed_columns <> ''
