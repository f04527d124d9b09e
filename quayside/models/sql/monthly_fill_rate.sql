SELECT supplier_id, date_trunc('month', received_date)::DATE AS month,
    round(sum(received_qty) * 1e4 / nullif(sum(ordered_qty), 0)) / 1e4 AS fill_rate
FROM fct_purchase_order_lines
WHERE received_date IS NOT NULL
GROUP BY ALL
