-- uses: judged_cells
WITH lost AS (
    SELECT sheet_id, row_no, column_name, cell, trim(cell, ' ') AS text,
        CASE WHEN column_name = 'trade_id' THEN NULL
            WHEN column_name LIKE '%date%' THEN
                CASE WHEN regexp_full_match(text, '[12]\d{3}-?\d\d-?\d\d( \d\d:\d\d(:\d\d)?)?') THEN 'date_as_text'
                    WHEN outcome = 'valid' AND regexp_full_match(number_text, '\+?\d{1,6}(\.\d+)?') THEN 'padding' END
            WHEN column_name LIKE '%amount%' THEN
                CASE WHEN regexp_full_match(text, '\d{1,3}(,\d{3}){1,2}') THEN 'thousands_separator'
                    WHEN regexp_full_match(text, '\d{1,9} ?(sh|share|shares)') THEN 'unit' END
            WHEN regexp_full_match(text, '\$ ?\d{1,4}(\.\d+)?') THEN 'currency_sign'
            WHEN regexp_full_match(text, '\d{1,4},(\d{1,2}|\d{4})') THEN 'decimal_comma'
            WHEN regexp_full_match(text, '\d{1,3}(\.\d+)? ?%') THEN 'percent_sign' END AS slip
    FROM judged_cells
    WHERE outcome IN ('non_number', 'out_of_range')
        OR column_name = 'sell_datetime' AND outcome = 'valid' AND cell <= '0' AND number NOT IN (0, 25569)
)
SELECT sheet_id, row_no, column_name, cell, slip,
    CASE WHEN slip = 'date_as_text'
            THEN epoch(try_strptime(replace(text, '-', ''), ['%Y%m%d', '%Y%m%d %H:%M', '%Y%m%d %H:%M:%S'])
                - TIMESTAMP '1899-12-30') / 86400
        WHEN slip = 'decimal_comma' THEN replace(text, ',', '.')::DOUBLE
        WHEN slip = 'percent_sign' THEN rtrim(text, ' %')::DOUBLE / 100
        WHEN slip IS NOT NULL THEN regexp_replace(text, '[^\d.]', '', 'g')::DOUBLE END AS suggestion
FROM lost
