-- uses: sheet_header_drift
-- For every sheet and cell name, the position at which the sheet holds that cell; null if nowhere.
WITH layout AS (
    SELECT column_name, row_number() OVER () - 3 AS position FROM (DESCRIBE sheet_rows) QUALIFY position > 0
)
SELECT sheets.sheet_id, column_name, position,
    CASE WHEN here.sheet_id IS NULL THEN position ELSE coalesce(
        (SELECT min(cell_position) FROM sheet_header_drift AS moved
            WHERE moved.sheet_id = sheets.sheet_id AND moved.belongs_at = position),
        CASE WHEN here.belongs_at IS NULL THEN position END
    ) END AS source
FROM (SELECT DISTINCT sheet_id FROM sheet_rows) AS sheets
JOIN layout ON NOT starts_with(column_name, '_')
LEFT JOIN sheet_header_drift AS here ON here.sheet_id = sheets.sheet_id AND here.cell_position = position
