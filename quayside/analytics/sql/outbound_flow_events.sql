WITH weeks AS (
    SELECT sku_id, day - (isodow(day) - 1)::INTEGER AS monday, sum(daily_demand_qty)::BIGINT AS qty
    FROM stg_inventory_snapshots
    JOIN horizon_days ON day = snapshot_date
    GROUP BY ALL
)
SELECT unnest(['picked', 'shipped']) AS event_type, sku_id, qty,
    least(monday + 6, DATE '2025-06-29') AS event_ts,
    'demand' AS reference_type, 'WK-' || monday AS reference_id
FROM weeks
WHERE qty > 0
