"""Tests for tracing lots to their actual suppliers, using hand-calculated expected values."""

import pytest

from quayside.analytics.lots import delivered_defect_ppm, lot_trace
from tests.support import records, collect_sorted_rows, write_raw_tables


@pytest.fixture(scope="module")
def store(tmp_path_factory):
    return write_raw_tables(
        tmp_path_factory.mktemp("lots"),
        skus=records("sku_id primary_supplier_id", ("a", "usual")),
        purchase_orders=records("po_id supplier_id", ("p1", "usual"), ("p2", "spare")),
        shipments=records(
            "shipment_id po_id carrier",
            ("h1", "p1", "sea"),
            ("h2", "p2", "air"),
            ("h3", "?", "rail"),
        ),
        shipment_lines=records(
            "shipment_line_id shipment_id sku_id",
            ("own", "h1", "a"),
            ("second", "h2", "a"),
            ("no order", "h3", "a"),
            ("orphan", None, "?"),
        ),
        quality_inspections=records(
            "inspection_id shipment_line_id inspection_date inspected_qty defect_qty disposition",
            ("i1", "own", "2025-03-02", 100, None, None),
            ("i2", "own", "2025-03-01", 100, 1, "rework"),
            ("i3", "second", "2025-03-01", 30, 2, "rework"),
            ("i4", "second", "2025-03-01", 30, 4, "reject"),
            ("i9", "second", "soon", -10, -1, "accept"),
            ("i5", None, "2025-03-01", 7, 7, "reject"),
        ),
    )


def test_lot_trace_reports_supplier_and_latest_disposition(spark, store):
    trace_df = lot_trace(spark, store)
    assert collect_sorted_rows(
        trace_df, "shipment_line_id", "carrier", *trace_df.columns[7:]
    ) == [
        ("no order", "rail", None, "usual", None, 0, 0, 0, None),
        ("orphan", None, None, None, None, 0, 0, 0, None),
        ("own", "sea", "usual", "usual", False, 2, 200, 1, None),
        ("second", "air", "spare", "usual", True, 3, 50, 5, "reject"),
    ]


def test_defects_are_reattributed_from_primary_to_delivering_supplier(spark, store):
    assert collect_sorted_rows(delivered_defect_ppm(spark, store)) == [
        ("spare", 1, 50, 5, 5, 0, 100_000.0),
        ("usual", 1, 200, 1, 0, 5, 5000.0),
    ]
