"""Tests that large tables are never broadcast and are split into small tasks.

The size thresholds are lowered here so that small tables count as large.
"""

import re

import pytest

from quayside.models.lineage import MARTS, ModelRegistry
from quayside.operators import running, sizing
from quayside.operators.frames import create_small_df, union_all
from quayside.operators.upsert import collapse_to_patches
from quayside.period import LOAD_CLOCK
from quayside.plans import quarantine
from quayside.plans.landing import FeedSources, land
from quayside.quality.model_tests import ColumnTest, column_test_report
from quayside.reports import discover_queries
from quayside.schema import EVENTS, ORDERS, SKUS, SNAPSHOTS
from quayside.sources import csv_drop
from quayside.sources.files import StoragePath
from quayside.sources.scratch import materialize, session_folder
from quayside.sources.warehouse import Warehouse
from tests.example import EXAMPLE
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    shuffled_scans,
    write_files,
    write_raw_tables,
)

PATCHED_ROWS = [("p1", "closed"), ("p2", "closed"), ("p3", "open")]


@pytest.fixture
def too_large_to_broadcast(monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse_dir = write_raw_tables(tmp_path / "odd name [1]", **EXAMPLE)
    return Warehouse(spark, warehouse_dir, schema_prefix=f"{tmp_path.name}_")


@pytest.fixture
def drop(tmp_path):
    csv_text = "po_id,status\np2,closed\np3,open"
    return FeedSources(write_files(tmp_path / "drop", {ORDERS.file_name: csv_text}))


def test_no_mart_broadcasts_a_large_table(warehouse, too_large_to_broadcast):
    for mart in MARTS:
        join_keys = re.findall(
            r"BroadcastHashJoin \[(\w+)",
            get_physical_plan(ModelRegistry(warehouse)[mart]),
        )
        assert set(join_keys) <= {"supplier_id"}, mart


def test_large_table_and_patches_are_not_broadcast(
    warehouse, drop, too_large_to_broadcast
):
    for _ in range(2):
        land(warehouse, drop, LOAD_CLOCK, [ORDERS])
        view_df = warehouse.spark.table(warehouse.raw(ORDERS).publish_view())
        for df in (warehouse.read_raw(ORDERS), view_df):
            assert "Broadcast" not in get_physical_plan(df)
            assert collect_sorted_rows(df, "po_id", "status") == PATCHED_ROWS


def test_file_validation_does_not_sort_lines(spark, drop):
    lines_df = csv_drop.read_lines(
        csv_drop.list_drop_files(spark, drop.drop), session_folder(spark)
    )
    files_df = csv_drop.validate_files(lines_df)
    assert "Sort" not in get_physical_plan(files_df)
    assert collect_sorted_rows(files_df, "header_text", "record_count", "reason") == [
        ("po_id,status", 2, None)
    ]


@pytest.mark.parametrize("are_many", [False, True])
def test_multiline_records_do_not_shuffle_other_tables(
    spark, tmp_path, monkeypatch, are_many
):
    if are_many:
        monkeypatch.setattr(csv_drop, "_MAX_BROADCAST_ROWS", 2)
    file_contents = {"skus.csv": 'sku_id\n"a\n\nb"\nc', ORDERS.file_name: "po_id\np1"}
    files = csv_drop.list_drop_files(spark, write_files(tmp_path, file_contents))
    lines_df = csv_drop.read_lines(files, session_folder(spark), multiline=True).filter(
        "line_no > 1"
    )
    orders_df = lines_df.filter(f"table_name = '{ORDERS.raw_name}'")
    assert not any("line_text" in scan for scan in shuffled_scans(orders_df))
    assert collect_sorted_rows(lines_df, "line_no", "line_text") == [
        (2, '"a\n\nb"'),
        (2, "p1"),
        (5, "c"),
    ]


def test_patches_match_with_and_without_map_side_aggregation(spark):
    records_df = spark.range(40).selectExpr(
        "string(id % 30) AS po_id",
        *[f"string(nullif(id, 35)) AS {column}" for column in ORDERS.value_columns],
        "if(id < 33, array('status', 'order_date'), array('status')) AS _supplied",
        *["1L AS _load_id", "id AS _record_no", "bigint(NULL) AS _turn"],
    )
    patches_df = collapse_to_patches(records_df, ORDERS, tasks=3)
    assert "Aggregate" not in get_physical_plan(patches_df).partition("Exchange")[2]
    assert sorted(patches_df.collect()) == sorted(
        collapse_to_patches(records_df, ORDERS).collect()
    )


@pytest.fixture
def twelve_tasks(spark, monkeypatch, unruly_data):
    """Return a function that sets TASK_BYTES to one twelfth of a table's file size."""

    def set_task_bytes(table):
        file_size = StoragePath(spark, f"{unruly_data}/{table.raw_name}.parquet").size()
        monkeypatch.setattr(sizing, "TASK_BYTES", file_size // 12)

    return set_task_bytes


def test_stock_ledger_partitions_scale_with_input_size(
    spark, unruly_data, twelve_tasks
):
    twelve_tasks(EVENTS)
    ledger_df = discover_queries()["event_stock_ledger"](spark, unruly_data)
    assert ledger_df.rdd.getNumPartitions() >= 12
    assert assert_matches_sql(ledger_df, "event_stock_ledger", unruly_data) > 0


def test_oversized_range_partitions_are_repartitioned(spark, configure, monkeypatch):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    monkeypatch.setattr(running, "SLICE_ROWS", 50)
    ranked_df = (
        running.RangePartitionedRows.of(spark.range(1000), "id")
        .with_sums({"place": "1"})
        .rows
    )
    assert ranked_df.rdd.getNumPartitions() == 20
    assert collect_sorted_rows(ranked_df) == [(n, n + 1) for n in range(1000)]


def test_rollforward_partitions_scale_with_input_size(spark, unruly_data, twelve_tasks):
    twelve_tasks(SNAPSHOTS)
    balances_df = discover_queries()["inventory_rollforward"](spark, unruly_data)
    assert get_physical_plan(balances_df).count("Exchange") == 2
    assert balances_df.rdd.getNumPartitions() >= 12
    assert assert_matches_sql(balances_df, "inventory_rollforward", unruly_data) > 0


def test_anomaly_model_uses_multiple_tasks_and_avoids_extra_join(
    spark, unruly_data, twelve_tasks
):
    twelve_tasks(SNAPSHOTS)
    scored_df = discover_queries()["inventory_anomaly_model"](spark, unruly_data)
    assert len(scored_df.inputFiles()) > 1 and "Join" not in get_physical_plan(
        scored_df
    )
    models = ModelRegistry.at(spark, unruly_data)
    columns = ("sku_id", "snapshot_date", "abc_class")
    expected_df = models["stg_inventory_snapshots"].join(
        models["stg_skus"], "sku_id", "left"
    )
    assert collect_sorted_rows(scored_df, *columns) == collect_sorted_rows(
        expected_df, *columns
    )


def stored(spark, rows):
    df = create_small_df(spark, rows, "k string, v double").coalesce(1)
    return materialize(df, session_folder(spark) / "rows")


def test_compaction_scans_base_table_and_patches_once(warehouse, drop, monkeypatch):
    land(warehouse, drop, LOAD_CLOCK, [ORDERS])
    table, written_dfs = warehouse.raw(ORDERS), []
    write_copy = table._write_copy
    monkeypatch.setattr(
        table,
        "_write_copy",
        lambda df, *args: (written_dfs.append(df), write_copy(df, *args)),
    )
    table.fold()
    assert get_physical_plan(written_dfs[0]).count("FileScan") == 2
    assert collect_sorted_rows(table.read(), "po_id", "status") == PATCHED_ROWS


def test_inventory_fact_partitions_scale_with_input_size(
    spark, unruly_data, twelve_tasks
):
    twelve_tasks(SNAPSHOTS)
    fact_df = ModelRegistry.at(spark, unruly_data)["fct_inventory_daily"]
    assert get_physical_plan(fact_df).count("Exchange") == 1
    assert fact_df.rdd.getNumPartitions() >= 12
    assert assert_matches_sql(fact_df, "fct_inventory_daily", unruly_data) > 0


def test_large_key_columns_are_repartitioned_before_aggregation(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(sizing, "TASK_BYTES", 20)
    models = ModelRegistry(warehouse)
    key_batches = ([None, "a", "b"], [None, None, "a", "c", ""])
    models.use(
        [
            (
                "rows",
                union_all(
                    stored(spark, [(k, 1.0) for k in keys]) for keys in key_batches
                ),
            )
        ]
    )
    tests = [ColumnTest("rows", "k", test) for test in ("not_null", "unique")]
    report_df = column_test_report(models, tests)
    assert "Aggregate" not in get_physical_plan(report_df).rpartition("Exchange")[2]
    assert collect_sorted_rows(report_df, "test_name", "failures") == [
        ("not_null", 3),
        ("unique", 1),
    ]


def test_quarantine_neither_sorts_nor_broadcasts_large_tables(
    warehouse, too_large_to_broadcast
):
    invalid_skus_df = (
        warehouse.read_raw(SKUS)
        .filter("sku_id = 'a'")
        .selectExpr("*", "'orphan' AS reason")
    )
    invalid_df = quarantine._find_invalid_rows(
        warehouse, SNAPSHOTS, {SKUS: invalid_skus_df}
    )
    valid_df = quarantine._exclude_invalid_rows(
        warehouse.read_raw(SNAPSHOTS), invalid_df, SNAPSHOTS
    )
    assert not re.search("Broadcast|Sort", get_physical_plan(valid_df))
    assert (
        collect_sorted_rows(invalid_df, "sku_id", "reason")
        == [("a", "parent_quarantined")] * 3
    )
    assert collect_sorted_rows(valid_df, "sku_id") == [("b",)]
