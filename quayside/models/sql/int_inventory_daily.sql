SELECT s.*,
    total / days AS avg_daily_demand,
    CASE WHEN total > 0 THEN on_hand_qty * days / total END AS days_of_supply
FROM stg_inventory_snapshots s
LEFT JOIN sku_demand_totals d ON d.sku_id = s.sku_id
