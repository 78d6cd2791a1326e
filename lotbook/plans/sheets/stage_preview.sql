-- uses: row_cells, typed_sheet_rows
WITH first_rows AS (SELECT * FROM row_cells ORDER BY sheet_id, row_no LIMIT 3)
SELECT stage, sheet_id, row_no, stage_columns, ticker, entry_date, sell_shares_date_3, sell_datetime
FROM first_rows, (VALUES ('raw', 35), ('trimmed', 22)) AS stages (stage, stage_columns)
UNION ALL
SELECT 'typed', sheet_id, row_no, 22, ticker, entry_date::VARCHAR, sell_shares_date_3::VARCHAR,
    strftime(sell_datetime, '%Y-%m-%d %H:%M:%S.%f')
FROM typed_sheet_rows SEMI JOIN first_rows USING (sheet_id, row_no)
