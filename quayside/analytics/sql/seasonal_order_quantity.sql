SELECT po_line_id, sku_id, order_date, ordered_qty,
    total / days AS base_demand,
    1 + 0.35 * sin(2 * pi() * (dayofyear(order_date) - 80) / 365) AS season,
    greatest(1, round_even(total * 14 / days * season, 0))::BIGINT AS suggested_qty
FROM stg_purchase_order_lines
JOIN stg_purchase_orders USING (po_id)
JOIN sku_demand_totals USING (sku_id)
WHERE order_date IS NOT NULL
