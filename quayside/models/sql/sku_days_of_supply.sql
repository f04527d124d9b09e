SELECT sku_id, on_hand_qty AS current_on_hand, days_of_supply
FROM fct_inventory_daily
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY sku_id)
