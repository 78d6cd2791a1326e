-- uses: parsed_pulls
SELECT pull_id, sheet_id,
    CASE WHEN response IS NULL THEN 'unreadable' WHEN len(sheet) > 1 THEN 'ok' WHEN len(sheet) = 1 THEN 'header_only'
        WHEN json_type(response, '$.error') <> 'NULL' THEN 'error' ELSE 'no_values' END AS status,
    len(sheet) - 1 AS records,
    len([cells FOR cells IN sheet[2:] IF json_array_length(cells) < 35]) AS short_records,
    records >= 9998 AS at_limit,
    records - lag(records IGNORE NULLS) OVER (PARTITION BY sheet_id ORDER BY fetched_at, pull_id) AS record_change
FROM parsed_pulls
