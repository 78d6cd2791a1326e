-- uses: sheet_pull_audit
SELECT sheet_id, count(*) AS pulls, count(*) - count(records) AS failed_pulls,
    last(status ORDER BY fetched_at, pull_id) AS last_status,
    max(fetched_at) FILTER (records IS NOT NULL) AS last_usable_at,
    count(*) FILTER (usable_from_here = 0) AS failures_since,
    ((SELECT max(fetched_at)::DATE FROM sheet_pulls) - (max(fetched_at) FILTER (records IS NOT NULL))::DATE)::INT
        AS days_behind
FROM (
    SELECT *, count(records) OVER (PARTITION BY sheet_id ORDER BY fetched_at DESC, pull_id DESC) AS usable_from_here
    FROM sheet_pull_audit JOIN (SELECT DISTINCT pull_id, fetched_at FROM sheet_pulls) USING (pull_id)
)
GROUP BY sheet_id
