WITH headers AS (
    SELECT sheet_id, [*COLUMNS(* EXCLUDE (sheet_id, row_no, account_id))] AS cells
    FROM (SELECT DISTINCT * FROM sheet_rows WHERE row_no = 0)
), labels AS (
    SELECT sheet_id, generate_subscripts(cells, 1)::INT AS cell_position,
        translate(trim(coalesce(unnest(cells), ''), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS found_label
    FROM headers
), expected AS (
    SELECT cell_position, found_label AS expected_label
    FROM labels
    GROUP BY cell_position, found_label
    QUALIFY row_number() OVER (PARTITION BY cell_position ORDER BY count(*) DESC, found_label) = 1
)
SELECT sheet_id, cell_position, found_label, expected_label,
    (SELECT min(home.cell_position) FROM expected AS home WHERE home.expected_label = nullif(found_label, ''))
        AS belongs_at
FROM labels JOIN expected USING (cell_position)
WHERE found_label <> expected_label
