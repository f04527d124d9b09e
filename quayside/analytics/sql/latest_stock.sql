SELECT sku_id, snapshot_date, on_hand_qty
FROM stg_inventory_snapshots
WHERE on_hand_qty IS NOT NULL
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY sku_id)
