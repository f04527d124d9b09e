SELECT sku_id,
    round(sum(daily_demand_qty) * 36500 * count(on_hand_qty)
        / nullif(count(*) * sum(on_hand_qty), 0)) / 100 AS inventory_turns
FROM stg_inventory_snapshots
GROUP BY sku_id
