SELECT event_ts AS event_date, event_type, count(*) AS event_count,
    coalesce(sum(qty), 0)::BIGINT AS total_qty,
    count(DISTINCT sku_id) AS sku_count,
    (sum(total_qty) OVER (
        PARTITION BY event_type ORDER BY event_ts RANGE INTERVAL 6 DAYS PRECEDING
    ))::BIGINT AS qty_7d
FROM stg_material_flow_events
WHERE event_ts IS NOT NULL AND event_type IN ('received', 'putaway', 'picked', 'shipped')
GROUP BY event_ts, event_type
