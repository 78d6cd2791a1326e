WITH gaps AS (
    SELECT CASE WHEN year(entry_date) >= 1900 THEN strftime(entry_date, '%Y-%m') END AS entry_month,
        COLUMNS('trade_id|amount|price|stop_loss|adr_percent|market_cap|portfolio_risk') IS NULL,
        coalesce(year(COLUMNS('date')) < 1900, true),
        coalesce(trim(COLUMNS('ticker|review|setup'), ' ') = '', true)
    FROM trades
), counts AS (
    SELECT entry_month, column_name, count(*) AS trades, count(*) FILTER (is_missing) AS missing
    FROM (UNPIVOT gaps ON COLUMNS(* EXCLUDE entry_month) INTO NAME column_name VALUE is_missing)
    GROUP BY entry_month, column_name
)
SELECT * EXCLUDE (pooled, earlier_trades),
    (missing_share - earlier_share) / nullif(sqrt(pooled * (1 - pooled) * (1 / trades + 1 / earlier_trades)), 0) AS shift
FROM (
    SELECT *, missing / trades AS missing_share, sum(trades) OVER earlier AS earlier_trades,
        sum(missing) OVER earlier / earlier_trades AS earlier_share,
        (sum(missing) OVER earlier + missing) / (earlier_trades + trades) AS pooled
    FROM counts
    WINDOW earlier AS (
        PARTITION BY column_name ORDER BY entry_month NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
