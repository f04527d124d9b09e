SELECT s.shipment_id, s.po_id, o.supplier_id, s.carrier, o.order_date, o.promised_date,
    s.ship_date, s.received_date,
    (s.received_date - o.order_date)::INTEGER AS lead_time_days,
    s.received_date <= o.promised_date AS is_on_time
FROM stg_shipments s
JOIN stg_purchase_orders o ON o.po_id = s.po_id
