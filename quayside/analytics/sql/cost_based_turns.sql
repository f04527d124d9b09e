SELECT category, date_trunc('month', snapshot_date)::DATE AS month,
    count(DISTINCT snapshot_date)::INTEGER AS day_count,
    sum(daily_demand_qty * unit_cost::DECIMAL(38, 2)) AS cost_of_goods,
    sum(on_hand_qty * unit_cost::DECIMAL(38, 2))::DOUBLE / day_count AS avg_inventory_value,
    cost_of_goods::DOUBLE / day_count * 365 / nullif(avg_inventory_value, 0) AS inventory_turns
FROM stg_inventory_snapshots
JOIN stg_skus USING (sku_id)
WHERE on_hand_qty IS NOT NULL AND daily_demand_qty IS NOT NULL AND unit_cost IS NOT NULL
GROUP BY 1, 2
