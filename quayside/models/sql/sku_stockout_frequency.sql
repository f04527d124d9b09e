SELECT sku_id, round(count(*) FILTER (in_stockout) * 1e4 / count(*)) / 1e4 AS stockout_frequency
FROM stg_inventory_snapshots
GROUP BY sku_id
