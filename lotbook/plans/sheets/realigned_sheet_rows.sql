-- uses: realigned_cells as records, typed_records, cell_sources
SELECT sheet_id, row_no, lost_cells, typed_records.* EXCLUDE (sheet_id, row_no, sell_datetime),
    IF(lost_cells LIKE '%sell_datetime%' AND year(sell_shares_date_3) >= 1900, NULL, sell_datetime) AS sell_datetime
FROM typed_records
LEFT JOIN (
    SELECT sheet_id, string_agg(column_name, ',' ORDER BY position) AS lost_cells
    FROM cell_sources WHERE source IS NULL GROUP BY sheet_id
) USING (sheet_id)
