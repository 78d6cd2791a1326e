-- uses: typed_pull_records, newest_pulls
SELECT sheet_id, * EXCLUDE (pull_id, row_no, sheet_id, fetched_at),
    min(fetched_at) OVER (PARTITION BY sheet_id, trade_id) AS first_seen_at, fetched_at AS last_seen_at,
    pull_id NOT IN (SELECT pull_id FROM newest_pulls) AS removed
FROM typed_pull_records
WHERE trade_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sheet_id, trade_id ORDER BY fetched_at DESC, pull_id DESC, row_no DESC) = 1
