SELECT s.sku_id || '|' || s.snapshot_date AS inventory_day_key, s.*,
    round(total * 100 / days) / 100 AS avg_daily_demand,
    CASE WHEN total > 0 THEN round(on_hand_qty * days * 10 / total) / 10 END AS days_of_supply
FROM stg_inventory_snapshots s
LEFT JOIN sku_demand_totals d ON d.sku_id = s.sku_id
