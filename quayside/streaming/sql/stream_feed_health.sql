WITH deliveries AS (
    SELECT DISTINCT delivery_id, epoch_us(received_at) // 3600000000 AS hour,
        make_timestamp(epoch_us(received_at))::DATE AS day
    FROM webhook_deliveries
),
judged AS (
    SELECT *, json_extract_string(record, 'event_ts') AS event_ts
    FROM json_records WHERE feed_no = 3
)
SELECT to_timestamp(hour * 3600) AS hour_start, count(*) AS deliveries,
    count(load_id) - count(reason) AS accepted_count,
    count(*) - count(load_id) AS empty_count,
    count(reason) AS refused_count,
    count(*) FILTER (
        reason IS NULL AND try_cast(event_ts AS DATE)::VARCHAR = event_ts AND length(event_ts) = 10
        AND day - try_cast(event_ts AS DATE) > 1
    ) AS late_count
FROM deliveries
LEFT JOIN judged ON load_id = delivery_id
GROUP BY hour
