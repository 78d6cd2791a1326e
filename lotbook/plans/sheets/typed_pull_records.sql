-- uses: pull_cells as records, typed_records
SELECT * FROM typed_records
