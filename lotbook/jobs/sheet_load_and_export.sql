-- uses: typed_pull_records, newest_pulls
SELECT * EXCLUDE (pull_id, row_no, sheet_id, fetched_at)
FROM typed_pull_records SEMI JOIN newest_pulls USING (pull_id)
