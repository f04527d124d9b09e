WITH days AS (
    SELECT s.sku_id, s.snapshot_date, p.on_hand_qty AS previous_on_hand,
        coalesce(sum(r.received_qty), 0)::BIGINT AS received_qty, s.daily_demand_qty, s.on_hand_qty
    FROM stg_inventory_snapshots s
    JOIN stg_inventory_snapshots p ON p.sku_id = s.sku_id AND p.snapshot_date = s.snapshot_date - 1
    LEFT JOIN stg_shipment_lines r ON r.sku_id = s.sku_id AND r.received_date = s.snapshot_date
    WHERE p.on_hand_qty IS NOT NULL AND s.daily_demand_qty IS NOT NULL
    GROUP BY ALL
)
SELECT *, greatest(0, previous_on_hand + received_qty - daily_demand_qty) AS expected_qty,
    on_hand_qty - expected_qty AS unexplained_qty
FROM days
WHERE unexplained_qty != 0
