"""Tests for dry runs on real directories and for quarantine. Invalid values are synthetic."""

import pytest

from quayside.cli import main
from quayside.plans.quarantine import build_from_valid_rows
from quayside.schema import (
    INSPECTIONS,
    ORDER_LINES,
    SHIPMENT_LINES,
    SHIPMENTS,
    SKUS,
    SNAPSHOTS,
)
from quayside.sources.warehouse import Warehouse
from tests.example import EXAMPLE
from tests.support import (
    records,
    collect_sorted_rows,
    write_files,
    write_inbox,
    write_raw_tables,
)


@pytest.fixture
def preflight(spark, tmp_path):
    """Return a function that runs preflight and checks that the example warehouse is unchanged."""
    warehouse_dir = tmp_path / "store"
    write_raw_tables(warehouse_dir, **EXAMPLE)

    def run_preflight(*feed_args):
        files_before = sorted(warehouse_dir.rglob("*"))
        path_args = (
            "--warehouse",
            str(warehouse_dir),
            "--reports",
            str(tmp_path / "reports"),
        )
        exit_code = main(["preflight", *path_args, *feed_args], spark)
        assert sorted(warehouse_dir.rglob("*")) == files_before
        reports = Warehouse(spark, tmp_path / "reports")
        return exit_code, lambda name: reports.table("preflight", name).read()

    return run_preflight


def test_dry_run_reports_every_invalid_record(preflight, tmp_path):
    csv_files = {
        "1/skus.csv": "# banner\ncolour,sku_id,colour\nred,c\n\nblue",
        "2/shipments.csv": "shipment_id,po_id,ship_date\nh8,p9,soon\n,p1\nh1,p1\nh1,p2",
    }
    pages = {
        "skus/3.json": '[{"sku_id": "a", "category": "x"}, {"tier": 1}]',
        "skus/4.json": "[",
    }
    exit_code, read_report = preflight(
        *("--drop", write_files(tmp_path / "drop", csv_files)),
        *("--catalog", write_files(tmp_path / "catalog", pages)),
        *("--webhooks", write_inbox(tmp_path / "inbox", {5: '{"door": 1}', 6: {}})),
    )
    assert exit_code == 1
    assert collect_sorted_rows(
        read_report("refused_records").drop("feed", "table_name")
    ) == [
        (1, 2, "unknown_column", "colour", "colour,sku_id,colour"),
        (1, 5, "null_key", "sku_id", "blue"),
        (3, 2, "missing_field", "category", None),
        (3, 2, "null_key", "sku_id", None),
        (4, 0, "malformed", "*", None),
        (5, 1, "null_key", "event_id", '{"door": 1}'),
        (5, 1, "unknown_column", "door", '{"door": 1}'),
    ]
    assert collect_sorted_rows(read_report("key_audit")) == [
        (1, "raw_skus", 2, 1, 1, 0, False),
        (2, "raw_shipments", 4, 1, 2, 1, False),
    ]
    assert collect_sorted_rows(read_report("summary").filter("NOT passed")) == [
        ("raw_material_flow_events", 1, 0, 0, 0, 0, 0, 0, 0, False),
        ("raw_shipments", 0, 1, 2, 1, 0, 1, 0, 1, False),
        ("raw_skus", 3, 1, 0, 0, 0, 0, 0, 0, False),
    ]


def test_dry_run_resolves_foreign_keys_across_feeds(preflight, tmp_path):
    drop_dir = write_files(
        tmp_path / "drop", {"skus.csv": "sku_id,primary_supplier_id\na,s9"}
    )
    catalog_dir = write_files(
        tmp_path / "catalog", {"suppliers/1.json": '[{"supplier_id": "s9"}]'}
    )
    exit_code, read_report = preflight("--drop", drop_dir, "--catalog", catalog_dir)
    assert exit_code == 0
    assert collect_sorted_rows(read_report("change_log")) == [
        ("raw_skus", "a", "primary_supplier_id", "update", "s1", "s9"),
        ("raw_suppliers", "s9", "*", "insert", None, None),
    ]


def test_quarantine_cascades_to_child_rows_and_marts_keep_valid_rows(spark, tmp_path):
    invalid_tables = {
        "skus": records(
            "sku_id primary_supplier_id unit_cost", ("a", "s1", 1), ("b", "s9", "n/a")
        ),
        "shipments": [*EXAMPLE["shipments"], {"shipment_id": "h4"}],
    }
    warehouse_dir = write_raw_tables(tmp_path, **EXAMPLE | invalid_tables)
    build = build_from_valid_rows(Warehouse(spark, warehouse_dir))

    quarantined_rows = {
        table: collect_sorted_rows(df, table.key[0], "reason", "column_name")
        for table, df in build.quarantined.items()
    }
    cascade_reason = "parent_quarantined"
    assert {table: rows for table, rows in quarantined_rows.items() if rows} == {
        SKUS: [("b", "unreadable", "unit_cost")],
        SHIPMENTS: [("h4", "orphan", "po_id")],
        ORDER_LINES: [
            ("l2", cascade_reason, "sku_id"),
            ("l4", cascade_reason, "sku_id"),
        ],
        SHIPMENT_LINES: [("x3", cascade_reason, "po_line_id")],
        INSPECTIONS: [("i2", cascade_reason, "shipment_line_id")],
        SNAPSHOTS: [("b", cascade_reason, "sku_id")],
    }
    assert ("raw_purchase_order_lines", 2, 2) in collect_sorted_rows(build.counts)
    assert [check.passed for check in build.checks] == [True] * 48
    order_lines_df = (
        Warehouse(spark, warehouse_dir).mart("fct_purchase_order_lines").read()
    )
    assert collect_sorted_rows(order_lines_df, "po_line_id") == [("l1",), ("l3",)]
    assert Warehouse(spark, warehouse_dir).read_raw(ORDER_LINES).count() == 4
