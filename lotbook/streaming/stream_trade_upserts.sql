-- uses: last_edits
SELECT * EXCLUDE (edit_id, edited_at, received_at, edit_kind), edit_id, edited_at
FROM last_edits
WHERE edit_kind <> 'delete'
