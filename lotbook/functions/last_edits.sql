-- The edit that decides each trade.
SELECT *
FROM trade_edits
WHERE trade_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY edited_at DESC, edit_id DESC) = 1
