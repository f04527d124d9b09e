WITH landed (table_name, landed_date, day) AS (
    SELECT 'raw_inventory_snapshots', make_timestamp(epoch_us(_landed_at))::DATE, s.snapshot_date
    FROM raw_inventory_snapshots r
    LEFT JOIN stg_inventory_snapshots s
        ON s.sku_id = r.sku_id AND s.snapshot_date::VARCHAR = r.snapshot_date
    UNION ALL
    SELECT 'raw_material_flow_events', make_timestamp(epoch_us(_landed_at))::DATE, s.event_ts
    FROM raw_material_flow_events
    JOIN stg_material_flow_events s USING (event_id)
)
SELECT table_name, landed_date, count(*) AS row_count, count(*) - count(day) AS undated_rows,
    count(*) FILTER (landed_date - day > 1) AS late_rows,
    max(landed_date - day)::INTEGER AS max_lag_days
FROM landed
GROUP BY table_name, landed_date
