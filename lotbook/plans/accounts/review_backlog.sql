-- uses: trade_figures
WITH marked AS (
    SELECT *,
        CASE WHEN trello_trade_review IS NULL THEN 'unknown' WHEN trello_trade_review = 'yes' THEN 'exact'
            WHEN regexp_full_match(trello_trade_review, ' *[Yy][Ee][Ss] *') THEN 'loose' ELSE 'none' END AS mark
    FROM trade_figures
    WHERE closed
)
SELECT account_id, strftime(entry_date, '%Y-%m') AS entry_month, count(*) AS closed_trades,
    count(*) FILTER (mark = 'exact') AS reviewed, count(*) FILTER (mark = 'loose') AS loosely_reviewed,
    count(*) FILTER (mark = 'unknown') AS unknown_review, count(*) FILTER (mark = 'none') AS not_reviewed,
    coalesce(sum(profit) FILTER (mark IN ('unknown', 'none') AND profit < 0), 0)::BIGINT AS unreviewed_loss
FROM marked
GROUP BY account_id, entry_month
