-- uses: parsed_pulls
-- The newest usable pull of each sheet.
SELECT sheet_id, first(pull_id ORDER BY fetched_at DESC, pull_id DESC) AS pull_id
FROM parsed_pulls
WHERE sheet IS NOT NULL
GROUP BY sheet_id
