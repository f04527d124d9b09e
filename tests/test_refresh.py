"""Tests for the daily refresh and the CLI. Invalid files are synthetic."""

import json
import logging
import os
from datetime import timedelta
from functools import partial

import pytest

from quayside.cli import main
from quayside.models.lineage import MARTS, ModelRegistry
from quayside.period import LOAD_CLOCK
from quayside.plans.landing import FeedSources, land
from quayside.plans.monthly_merge import MART, merge_monthly_mart
from quayside.plans.nightly import (
    IngestedFiles,
    find_new_files,
    land_night,
    mark_processed,
    get_run_history,
)
from quayside.plans.refresh import RunStoppedError, refresh
from quayside.schema import ORDERS, SHIPMENTS, SKUS, SUPPLIERS, TABLES
from quayside.sources.warehouse import Warehouse
from tests.example import EXAMPLE
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    write_files,
    write_raw_tables,
)

# File name -> (header, template for record n). Together the files pass every quality gate.
VALID_FILE_TEMPLATES = {
    "suppliers.csv": ("supplier_id,promised_lead_time_days", "{n},9"),
    "skus.csv": ("sku_id,primary_supplier_id", "{n},{n}"),
    "purchase_orders.csv": (
        "po_id,supplier_id,order_date,promised_date",
        "{n},{n},2025-01-01,2025-01-10",
    ),
    "purchase_order_lines.csv": (
        "po_line_id,po_id,sku_id,ordered_qty",
        "{n},{n},{n},5",
    ),
    "shipments.csv": ("shipment_id,po_id,received_date", "{n},{n},2025-01-08"),
    "shipment_lines.csv": ("shipment_line_id,po_line_id,received_qty", "{n},{n},5"),
    "quality_inspections.csv": (
        "inspection_id,sku_id,inspection_date",
        "{n},{n},2025-01-09",
    ),
    "inventory_snapshots.csv": ("snapshot_date,sku_id,on_hand_qty", "2025-01-09,{n},5"),
    "material_flow_events.csv": ("event_id", "{n}"),
}


def make_valid_files(batch_dir, count=1000):
    return {
        f"{batch_dir}/{name}": "\n".join(
            [header, *[template.format(n=n) for n in range(count)]]
        )
        for name, (header, template) in VALID_FILE_TEMPLATES.items()
    }


@pytest.fixture
def sound_drop(tmp_path):
    return write_files(tmp_path / "drop", make_valid_files(1))


@pytest.fixture
def command(spark, tmp_path):
    def run_cli(*args):
        options = (
            "--warehouse",
            tmp_path / "store",
            "--schema-prefix",
            f"{tmp_path.name}_",
        )
        return main([str(arg) for arg in (*args, *options)], spark)

    return run_cli


def test_valid_drop_passes_and_corrupted_drop_fails_quality_gate(
    command, sound_drop, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "quayside")
    assert command("refresh", "--drop", sound_drop) == 0
    assert caplog.text.count("PASS") == 9 + 48 + 9 + 9 + 12 + 5

    caplog.clear()
    corrupted_files = {"2/shipment_lines.csv": "shipment_line_id,received_qty\n7"}
    write_files(tmp_path / "drop", make_valid_files(2, count=10) | corrupted_files)
    base_paths = sorted((tmp_path / "store" / "raw").glob("*/*-rows*"))
    assert command("refresh", "--drop", sound_drop, "--strict", "--no-fold") == 1
    assert "refresh failed: null_rate raw_shipment_lines.received_qty" in caplog.text
    assert "mart_quality" not in caplog.text
    assert sorted((tmp_path / "store" / "raw").glob("*/*-rows*")) == base_paths


def test_refresh_without_new_files_fails_and_preserves_newer_values(
    spark, tmp_path, sound_drop
):
    warehouse = Warehouse(spark, tmp_path / "store", schema_prefix="silent_")
    assert not any(
        stage.failures for stage in refresh(warehouse, sound_drop, LOAD_CLOCK)
    )
    page = json.dumps([{"supplier_id": "7", "promised_lead_time_days": 12}])
    catalog_dir = write_files(tmp_path / "catalog", {"suppliers/1.json": page})
    land(warehouse, FeedSources(catalog=catalog_dir), LOAD_CLOCK, [SUPPLIERS])

    stages = refresh(warehouse, sound_drop, LOAD_CLOCK + timedelta(days=3))
    assert {stage.name: stage.failures for stage in stages if stage.failures} == {
        "land": 9,
        "freshness": 9,
    }
    supplier_df = warehouse.read_raw(SUPPLIERS).filter("supplier_id = '7'")
    assert collect_sorted_rows(
        supplier_df, "promised_lead_time_days", "_landed_at"
    ) == [("12", LOAD_CLOCK)]
    assert "Join" not in get_physical_plan(
        supplier_df
    ), "the run has folded the page into the table"


def test_file_discovery_skips_complete_drops_and_finds_late_files(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "store")
    drop_dir = tmp_path / "drop"
    late_file = "2025-07-02/skus.csv"
    for batch_dir in ("2025-07-01", "2025-07-02"):
        write_files(
            drop_dir,
            {name: "" for name in make_valid_files(batch_dir) if name != late_file},
        )

    def process_new_files():
        files = find_new_files(warehouse, str(drop_dir))
        mark_processed(warehouse, IngestedFiles(list(files), [], []), LOAD_CLOCK)
        return sorted(file.path.rpartition("drop/")[2] for file in files.values())

    assert len(process_new_files()) == 17
    # Listing the complete drop or a hidden directory would fail because these files are ambiguous.
    ignored_files = [
        "2025-07-01/x/skus.csv",
        "2025-07-01/y/skus.csv",
        "_x/skus.csv",
        ".y/skus.csv",
    ]
    write_files(drop_dir, dict.fromkeys([late_file, *ignored_files], ""))
    assert process_new_files() == [late_file]
    assert process_new_files() == []
    write_files(drop_dir, {"2025-07-03/skus.csv": ""})
    assert process_new_files() == ["2025-07-03/skus.csv"]


def test_file_outside_batch_directories_is_reingested_when_replaced(
    spark, command, tmp_path
):
    warehouse = Warehouse(spark, write_raw_tables(tmp_path / "store"))
    drop_dir = write_files(tmp_path / "drop", {"skus.csv": "sku_id\na"})
    land_night(warehouse, drop_dir, LOAD_CLOCK)
    assert (
        command(
            "nightly", "--drop", drop_dir, "--clock", LOAD_CLOCK + timedelta(days=1)
        )
        == 1
    )
    write_files(tmp_path / "drop", {"skus.csv": "sku_id\nb"})
    os.utime(tmp_path / "drop" / "skus.csv", (2e9, 2e9))
    land_night(warehouse, drop_dir, LOAD_CLOCK + timedelta(days=2))

    history_df = get_run_history(warehouse).read().filter("table_name = 'raw_skus'")
    runs = collect_sorted_rows(
        history_df, "run_date", "files_landed", "row_count", "passed"
    )
    assert [run[1:] for run in runs] == [(1, 1, True), (0, 1, False), (1, 2, True)]


def test_strict_refresh_skips_build_when_file_is_missing(spark, tmp_path):
    warehouse = Warehouse(spark, write_raw_tables(tmp_path / "store"))
    drop_dir = write_files(tmp_path / "drop", {"skus.csv": "sku_id\na"})
    (stage,) = refresh(warehouse, drop_dir, LOAD_CLOCK, strict=True)
    assert (stage.name, len(stage.checks), stage.failures) == ("land", 9, 8)
    assert not warehouse.mart("dim_sku").exists()


def test_interrupted_ingestion_is_atomic_per_table(spark, tmp_path, sound_drop):
    open_warehouse = partial(
        Warehouse, spark, write_raw_tables(tmp_path / "store", **EXAMPLE)
    )

    def interrupt_run(table):
        if table is not SUPPLIERS:
            raise RunStoppedError

    with pytest.raises(RunStoppedError):
        refresh(open_warehouse(), sound_drop, LOAD_CLOCK, before_table=interrupt_run)
    assert [
        open_warehouse().read_raw(table).count() for table in (SUPPLIERS, ORDERS)
    ] == [1003, 2]


def test_retry_produces_same_tables_as_uninterrupted_run(spark, tmp_path, sound_drop):
    def refresh_and_collect(name, landed_before_stop):
        warehouse_dir = write_raw_tables(tmp_path / name, **EXAMPLE)
        open_warehouse = partial(
            Warehouse, spark, warehouse_dir, schema_prefix=f"{name}_"
        )

        def interrupt_run(table):
            if table not in landed_before_stop:
                raise RunStoppedError

        if landed_before_stop:
            with pytest.raises(RunStoppedError):
                refresh(
                    open_warehouse(), sound_drop, LOAD_CLOCK, before_table=interrupt_run
                )
        warehouse = open_warehouse()
        refresh(warehouse, sound_drop, LOAD_CLOCK)
        raw_dfs = [warehouse.read_raw(table) for table in TABLES]
        return [
            collect_sorted_rows(df)
            for df in raw_dfs + [warehouse.mart(mart).read() for mart in MARTS]
        ]

    expected = refresh_and_collect("unstopped", [])
    assert len(expected) == 18 and all(expected)
    assert refresh_and_collect("stopped_early", TABLES[:1]) == expected
    assert refresh_and_collect("stopped_late", TABLES[:8]) == expected


def test_cli_fails_on_rejected_loads_missing_files_and_failed_tests(
    command, tmp_path, caplog
):
    write_raw_tables(tmp_path / "store", **EXAMPLE)
    orphan_dir = write_files(
        tmp_path / "orphan", {"skus.csv": "sku_id,primary_supplier_id\nc,nobody"}
    )
    unknown_column_dir = write_files(
        tmp_path / "unknown", {"skus.csv": "sku_id,colour\nd,red"}
    )

    assert command("land", "--drop", orphan_dir, "--domain", "reference") == 1
    assert "land failed: suppliers.csv is missing" in caplog.text
    assert command("land", "--drop", unknown_column_dir) == 1
    assert "land failed: 1 csv loads for raw_skus were refused" in caplog.text
    assert command("build") == 1
    assert (
        "build failed: model_test dim_sku relationship(primary_supplier_id)"
        in caplog.text
    )


def test_report_can_be_shown_and_published(spark, command, tmp_path, capsys):
    assert command("report", "po_status") == 1
    warehouse_dir = write_raw_tables(tmp_path / "store", **EXAMPLE)
    assert command("report", "po_status", "--publish") == 0
    assert "derived_status" in capsys.readouterr().out
    published_df = Warehouse(spark, warehouse_dir).mart("po_status").read()
    assert collect_sorted_rows(published_df, "po_id", "derived_status") == [
        ("p1", "closed"),
        ("p2", "open"),
    ]


def test_monthly_mart_merge_matches_full_rebuild(spark, tmp_path):
    warehouse = Warehouse(spark, write_raw_tables(tmp_path / "store", **EXAMPLE))
    ModelRegistry(warehouse).publish(MART)
    corrections = {
        "skus.csv": "sku_id,primary_supplier_id\nb,s2",
        "shipments.csv": "shipment_id,received_date\nh3,",
    }
    drop_dir = write_files(tmp_path / "drop", corrections)
    land(warehouse, FeedSources(drop=drop_dir), LOAD_CLOCK, [SKUS, SHIPMENTS])

    assert collect_sorted_rows(
        merge_monthly_mart(warehouse), "supplier_month_key", "change_type"
    ) == [
        ("s1|2025-02-01", "update"),
        ("s1|2025-03-01", "delete"),
        ("s2|2025-03-01", "insert"),
        (None, "insert"),
    ]
    assert collect_sorted_rows(warehouse.mart(MART).read()) == collect_sorted_rows(
        ModelRegistry(warehouse)[MART]
    )
    assert merge_monthly_mart(warehouse).isEmpty()
