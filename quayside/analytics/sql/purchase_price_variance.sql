SELECT supplier_id, date_trunc('month', order_date)::DATE AS month, count(*) AS line_count,
    sum(line_value) AS spend,
    sum(ordered_qty * unit_cost::DECIMAL(38, 2)) AS standard_spend,
    spend - standard_spend AS price_variance
FROM fct_purchase_order_lines
JOIN stg_skus USING (sku_id)
WHERE line_value IS NOT NULL AND unit_cost IS NOT NULL
    AND supplier_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY 1, 2
