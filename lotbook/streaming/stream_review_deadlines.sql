-- uses: edits_with_rows
WITH closes AS (
    SELECT trade_id, min(edited_at) AS closed_at
    FROM edits_with_rows
    WHERE sell_datetime IS DISTINCT FROM TIMESTAMP '1970-01-01'
    GROUP BY trade_id
)
SELECT trade_id, closed_at,
    min(edited_at) FILTER (trello_trade_review = 'yes' AND edited_at >= closed_at) AS reviewed_at,
    CASE WHEN reviewed_at <= closed_at + INTERVAL 7 DAYS THEN 'in_time' WHEN reviewed_at IS NOT NULL THEN 'late'
        WHEN (SELECT max(edited_at) FROM edits_with_rows) > closed_at + INTERVAL 7 DAYS THEN 'overdue'
        ELSE 'pending' END AS status
FROM closes JOIN edits_with_rows USING (trade_id)
GROUP BY trade_id, closed_at
