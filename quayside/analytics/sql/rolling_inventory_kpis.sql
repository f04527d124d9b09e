SELECT s.sku_id, s.snapshot_date, count(*)::INTEGER AS window_days,
    avg(w.daily_demand_qty) AS avg_demand_30d,
    CASE WHEN avg_demand_30d > 0 THEN s.on_hand_qty / avg_demand_30d END AS days_of_supply_30d,
    sum(w.daily_demand_qty) / count(*) * 365 / nullif(avg(w.on_hand_qty), 0) AS turns_30d
FROM stg_inventory_snapshots s
JOIN stg_inventory_snapshots w
    ON w.sku_id = s.sku_id AND s.snapshot_date - w.snapshot_date BETWEEN 0 AND 29
GROUP BY s.sku_id, s.snapshot_date, s.on_hand_qty
