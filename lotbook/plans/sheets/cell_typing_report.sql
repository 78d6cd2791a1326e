-- uses: judged_cells
SELECT column_name, count(*) FILTER (outcome = 'blank') AS blank_cells,
    count(*) FILTER (outcome = 'non_number') AS non_numbers, count(*) FILTER (outcome = 'out_of_range') AS out_of_range,
    count(*) FILTER (outcome = 'valid') AS valid_cells
FROM (DESCRIBE trades) LEFT JOIN judged_cells USING (column_name)
WHERE column_type <> 'VARCHAR' AND column_name <> 'account_id'
GROUP BY column_name
