SELECT sku_id, sum(daily_demand_qty) AS total, count(daily_demand_qty) AS days
FROM stg_inventory_snapshots
WHERE daily_demand_qty IS NOT NULL
GROUP BY sku_id
