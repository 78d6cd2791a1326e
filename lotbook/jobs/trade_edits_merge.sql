-- uses: last_edits
SELECT * FROM trades ANTI JOIN last_edits USING (trade_id)
UNION ALL
SELECT * EXCLUDE (edit_id, edited_at, received_at, edit_kind) FROM last_edits WHERE edit_kind <> 'delete'
