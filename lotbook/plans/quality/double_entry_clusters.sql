-- uses: trade_figures
WITH RECURSIVE links AS (
    SELECT DISTINCT a.trade_id, b.trade_id AS other_id
    FROM trade_figures AS a JOIN trade_figures AS b USING (account_id, symbol, share_amount)
    WHERE a.trade_id <> b.trade_id AND abs(a.entry_date - b.entry_date) <= 1 AND a.entry_price > 0 AND b.entry_price > 0
        AND greatest(a.entry_price, b.entry_price) <= 1.005 * least(a.entry_price, b.entry_price)
), reached AS (
    SELECT trade_id, other_id FROM links
    UNION
    SELECT reached.trade_id, links.other_id FROM reached JOIN links ON reached.other_id = links.trade_id
)
SELECT trade_id, min(other_id) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY trade_id
