SELECT date_trunc('hour', edited_at) AS hour_start, count(*) AS deliveries, count(DISTINCT edit_id) AS edits,
    count(DISTINCT edit_id) FILTER (edit_kind = 'delete') AS deletes,
    count(DISTINCT edit_id) FILTER (received_at > edited_at + INTERVAL 1 HOUR) AS late_edits,
    floor(max(epoch_us(received_at) - epoch_us(edited_at)) / 1000000)::BIGINT AS max_delay_seconds
FROM trade_edits
GROUP BY hour_start
