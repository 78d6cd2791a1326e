WITH known AS (
    SELECT * FROM trade_edits
    WHERE trade_id IS NOT NULL AND received_at <= TIMESTAMP '2023-02-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT * FROM trades ANTI JOIN known USING (trade_id)
UNION ALL
SELECT * EXCLUDE (edit_id, edited_at, received_at, edit_kind) FROM known WHERE edit_kind <> 'delete'
