SELECT * FROM (VALUES
    ('raw_suppliers', ['supplier_id'],
        ['supplier_id', 'supplier_name', 'country', 'tier', 'category', 'promised_lead_time_days',
         'onboarded_date']),
    ('raw_skus', ['sku_id'],
        ['sku_id', 'description', 'category', 'primary_supplier_id', 'unit_cost',
         'unit_of_measure', 'abc_class']),
    ('raw_purchase_orders', ['po_id'],
        ['po_id', 'supplier_id', 'order_date', 'promised_date', 'status']),
    ('raw_purchase_order_lines', ['po_line_id'],
        ['po_line_id', 'po_id', 'sku_id', 'ordered_qty', 'unit_price']),
    ('raw_shipments', ['shipment_id'],
        ['shipment_id', 'po_id', 'carrier', 'ship_date', 'received_date']),
    ('raw_shipment_lines', ['shipment_line_id'],
        ['shipment_line_id', 'shipment_id', 'po_line_id', 'sku_id', 'shipped_qty', 'received_qty',
         'received_date']),
    ('raw_quality_inspections', ['inspection_id'],
        ['inspection_id', 'shipment_line_id', 'sku_id', 'inspection_date', 'inspected_qty',
         'defect_qty', 'disposition']),
    ('raw_inventory_snapshots', ['sku_id', 'snapshot_date'],
        ['snapshot_date', 'sku_id', 'on_hand_qty', 'daily_demand_qty', 'in_stockout']),
    ('raw_material_flow_events', ['event_id'],
        ['event_id', 'event_type', 'sku_id', 'qty', 'event_ts', 'reference_type', 'reference_id'])
) layouts (table_name, key_columns, source_columns)
