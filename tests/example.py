"""A small, clean supply chain dataset whose KPIs can be verified by hand."""

from tests.support import records

EXAMPLE = {
    "suppliers": records(
        "supplier_id promised_lead_time_days", ("s1", 10), ("s2", 20), ("s3", 0)
    ),
    "skus": records("sku_id primary_supplier_id", ("a", "s1"), ("b", "s1")),
    "purchase_orders": records(
        "po_id supplier_id order_date promised_date status",
        ("p1", "s1", "2025-01-20", "2025-01-30", "closed"),
        ("p2", "s1", "2025-02-01", "2025-02-11", "open"),
    ),
    "purchase_order_lines": records(
        "po_line_id po_id sku_id ordered_qty",
        ("l1", "p1", "a", 100),
        ("l2", "p2", "b", 50),
        ("l3", "p2", "a", 50),
        ("l4", "p2", "b", 0),
    ),
    "shipments": records(
        "shipment_id po_id received_date",
        ("h1", "p1", "2025-01-26"),
        ("h2", "p1", "2025-02-01"),
        ("h3", "p2", "2025-02-11"),
    ),
    "shipment_lines": records(
        "shipment_line_id shipment_id po_line_id sku_id shipped_qty received_qty received_date",
        ("x1", "h1", "l1", "a", 60, 60, "2025-01-26"),
        ("x2", "h2", "l1", "a", 40, 40, "2025-02-01"),
        ("x3", "h3", "l2", "b", 40, 40, "2025-02-11"),
    ),
    "quality_inspections": records(
        "inspection_id shipment_line_id sku_id inspection_date inspected_qty defect_qty",
        ("i1", "x1", "a", "2025-01-27", 60, 0),
        ("i2", "x3", "b", "2025-03-01", 40, 1),
    ),
    "inventory_snapshots": records(
        "snapshot_date sku_id on_hand_qty daily_demand_qty in_stockout",
        ("2025-01-01", "a", 6, 4, "false"),
        ("2025-01-02", "a", 0, 8, "true"),
        ("2025-01-03", "a", 6, 3, "false"),
        ("2025-01-01", "b", 0, 0, "true"),
    ),
}
