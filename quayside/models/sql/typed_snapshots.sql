SELECT
    sku_id || '|' || snapshot_date AS row_key,
    CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND snapshot_date >= '0001' THEN try_cast(snapshot_date AS DATE) END AS snapshot_date,
    sku_id,
    CASE WHEN regexp_full_match(on_hand_qty, ' *[+-]?[0-9]+ *')
        THEN try_cast(on_hand_qty AS INTEGER) END AS on_hand_qty,
    CASE WHEN regexp_full_match(daily_demand_qty, ' *[+-]?[0-9]+ *')
        THEN try_cast(daily_demand_qty AS INTEGER) END AS daily_demand_qty,
    CASE WHEN lower(trim(in_stockout, ' ')) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
        WHEN lower(trim(in_stockout, ' ')) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false
        END AS in_stockout
FROM raw_inventory_snapshots
