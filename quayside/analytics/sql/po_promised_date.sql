SELECT po_id, supplier_id, order_date, promised_date,
    CASE WHEN (order_date - DATE '0001-01-01') + promised_lead_time_days
            BETWEEN 0 AND DATE '9999-12-31' - DATE '0001-01-01'
        THEN order_date + promised_lead_time_days END AS derived_promised_date,
    (promised_date - derived_promised_date)::INTEGER AS gap_days
FROM stg_purchase_orders
LEFT JOIN stg_suppliers USING (supplier_id)
