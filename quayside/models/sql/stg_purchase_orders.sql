SELECT
    po_id,
    supplier_id,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND order_date >= '0001' THEN try_cast(order_date AS DATE) END AS order_date,
    CASE WHEN regexp_full_match(promised_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND promised_date >= '0001' THEN try_cast(promised_date AS DATE) END AS promised_date,
    status
FROM raw_purchase_orders
