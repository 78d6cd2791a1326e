WITH edits AS (
    SELECT *, edit_kind = 'delete' AS is_delete,
        to_json(struct_pack(*COLUMNS(* EXCLUDE (edit_id, edited_at, received_at, edit_kind))))::VARCHAR AS state
    FROM (SELECT DISTINCT * FROM trade_edits WHERE trade_id IS NOT NULL)
), turning_points AS (
    SELECT *
    FROM edits
    WINDOW by_time AS (PARTITION BY trade_id ORDER BY edited_at, edit_id)
    QUALIFY is_delete OR lag(is_delete, 1, true) OVER by_time OR state IS DISTINCT FROM lag(state) OVER by_time
)
SELECT edit_id, (count(*) FILTER (NOT is_delete) OVER by_time)::INT AS version_no, edited_at AS valid_from,
    lead(edited_at) OVER by_time AS valid_to, valid_to IS NULL AS is_current,
    * EXCLUDE (edit_id, edited_at, received_at, edit_kind, is_delete, state)
FROM turning_points
WINDOW by_time AS (PARTITION BY trade_id ORDER BY edited_at, edit_id)
QUALIFY NOT is_delete
