-- uses: row_cells
-- Every cell of every record that is not a helper cell or free text, with what typing makes of it.
WITH cells AS (
    SELECT sheet_id, row_no, column_name, cell,
        regexp_extract(cell, '^[ \t-\r]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[ \t-\r]*$', 1) AS number_text,
        try_cast(number_text AS DECIMAL(38, 18)) AS number
    FROM row_cells UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        COLUMNS('^(trade_id|ticker|share_amount|entry_.*|initial_stop_loss|adr_percent|market_cap|portfolio_risk|sell_.*)$')
    ))
)
SELECT *,
    CASE WHEN cell IS NULL OR regexp_full_match(cell, '[ \t-\r]*') THEN 'blank'
        WHEN column_name = 'ticker' THEN 'valid'
        WHEN number_text = '' THEN 'non_number'
        WHEN CASE WHEN column_name = 'trade_id' THEN try_cast(trunc(number) AS BIGINT) IS NOT NULL
            WHEN column_name LIKE '%amount%' THEN try_cast(trunc(number) AS INT) IS NOT NULL
            WHEN column_name LIKE '%date%' THEN trunc(number) BETWEEN -693593 AND 2958465
            ELSE abs(round(number, 4)) < 10000 END THEN 'valid'
        ELSE 'out_of_range' END AS outcome
FROM cells
