"""Tests for landing data from files on disk. Malformed files and payloads are synthetic."""

import json
import re
from datetime import date, timedelta
from functools import partial
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from quayside.cli import main
from quayside.operators.frames import create_small_df
from quayside.period import LOAD_CLOCK
from quayside.plans.landing import (
    LandingError,
    FeedSources,
    land,
    land_dataframe,
    get_refusal_log,
    require_complete,
)
from quayside.schema import DOMAINS, EVENTS, ORDERS, SKUS, SNAPSHOTS, SUPPLIERS, TABLES
from quayside.sources import csv_drop
from quayside.sources.scratch import session_folder
from quayside.sources.warehouse import Warehouse
from tests.support import (
    LANDED,
    get_physical_plan,
    records,
    collect_sorted_rows,
    unreadable,
    write_files,
    write_inbox,
    write_raw_tables,
)


def test_upsert_updates_only_supplied_columns_with_latest_values(spark, tmp_path):
    existing = records(
        "po_id supplier_id status", *[(po, "s1", "open") for po in ("p1", "p2", "p3")]
    )
    warehouse = Warehouse(
        spark, write_raw_tables(tmp_path / "store", purchase_orders=existing)
    )
    drop_dir = write_files(
        tmp_path / "night [1]",
        {
            "9/purchase_orders.csv": "# banner\nstatus,po_id\r\nheld,p1\r\n\r\n,p4\r\nopen,#5\r\n",
            "10/purchase_orders.csv": "po_id,status\np1,first\np1,closed\np2",
            "10/notes.txt": "not a table",
        },
    )
    (load,) = land(warehouse, FeedSources(drop=drop_dir), LOAD_CLOCK, [ORDERS])

    assert collect_sorted_rows(
        warehouse.read_raw(ORDERS), "po_id", "supplier_id", "status", "_landed_at"
    ) == [
        ("#5", None, "open", LOAD_CLOCK),
        ("p1", "s1", "closed", LOAD_CLOCK),
        ("p2", "s1", None, LOAD_CLOCK),
        ("p3", "s1", "open", LANDED),
        ("p4", None, "", LOAD_CLOCK),
    ]
    assert load.tally("csv") == (2, 0, 6)
    assert (load.keys_written, load.keys_inserted) == (4, 2)


def test_later_feeds_take_precedence_and_rejected_loads_are_not_applied(
    spark, tmp_path
):
    sources = FeedSources(
        write_files(
            tmp_path / "drop",
            {
                "2025-07-01/suppliers.csv": "supplier_id,tier,country\ns1,approved,DE",
                "2025-07-02/suppliers.csv": "tier,supplier_id\nlost,s1\nno key",
                "2025-07-02/material_flow_events.csv": "event_id,qty,sku_id\ne1,1,a",
            },
        ),
        write_files(
            tmp_path / "catalog",
            {
                "suppliers/1.json": json.dumps(
                    [{"supplier_id": "s1", "tier": "top"}], indent=1
                ),
                "suppliers/2.json": '[{"supplier_id": "s1", "tier": "x"}, {"supplier_id": "s2"}]',
            },
        ),
        write_inbox(
            tmp_path / "inbox",
            {
                1: '{"event_id": "e1", "qty": 2.50}',
                2: '{"event_id": "e1", "door": 7}',
                3: "ping",
            },
        ),
    )
    warehouse = Warehouse(spark, tmp_path / "store")
    loads = land(warehouse, sources, LOAD_CLOCK, [SUPPLIERS, EVENTS])

    assert collect_sorted_rows(warehouse.read_raw(SUPPLIERS), "tier", "country") == [
        ("top", "DE")
    ]
    assert collect_sorted_rows(warehouse.read_raw(EVENTS), "qty", "sku_id") == [
        ("2.50", "a")
    ]
    assert collect_sorted_rows(
        get_refusal_log(warehouse).read(), "feed", "load_id", "reason"
    ) == [
        ("catalog", 2, "missing_field"),
        ("csv", 20250702, "null_key"),
        ("webhook", 2, "unknown_column"),
        ("webhook", 3, "malformed"),
    ]
    with pytest.raises(
        LandingError, match="2 webhook loads for raw_material_flow_events"
    ):
        require_complete(loads)


def test_land_dataframe_orders_by_sequence_and_rejects_null_keys_and_unknown_columns(
    spark,
):
    warehouse = Warehouse.scratch(spark)

    def land_skus(columns_ddl, *rows):
        df = create_small_df(spark, rows, f"seq int, sku_id string, {columns_ddl}")
        return land_dataframe(warehouse, SKUS, df, "seq", LOAD_CLOCK)

    assert (
        land_skus("unit_cost int", (2, "a", 20), (1, "a", 10)).tally("frame").records
        == 2
    )
    land_skus("abc_class string, _landed_at string", (1, "a", "A", "ignored"))
    with pytest.raises(LandingError):
        land_skus("unit_cost int", (1, "a", 99), (2, None, 99))
    with pytest.raises(LandingError):
        land_skus("colour string", (1, "b", "red"))
    assert collect_sorted_rows(warehouse.read_raw(SKUS), "unit_cost", "abc_class") == [
        ("20", "A")
    ]


def test_expect_files_accepts_empty_file_and_raises_on_missing_file(spark, tmp_path):
    drop_dir = write_files(tmp_path / "drop", {"suppliers.csv": ""})
    warehouse = Warehouse(spark, tmp_path / "store")
    loads = land(
        warehouse, FeedSources(drop=drop_dir), LOAD_CLOCK, DOMAINS["reference"]
    )
    require_complete(loads)
    with pytest.raises(LandingError, match="^skus.csv is missing$"):
        require_complete(loads, expect_files=True)
    assert warehouse.read_raw(SKUS).count() == 0


def land_snapshots(warehouse, base_dir, *lines):
    text = "\n".join(["sku_id,snapshot_date,on_hand_qty", *lines])
    drop_dir = write_files(base_dir / uuid4().hex, {"1/inventory_snapshots.csv": text})
    (load,) = land(warehouse, FeedSources(drop=drop_dir), LOAD_CLOCK, [SNAPSHOTS])
    return load


@pytest.fixture
def reopen(spark, tmp_path):
    """Load three months of snapshots into small buckets and return a factory for that warehouse."""
    options = {"schema_prefix": f"{tmp_path.name}_", "bucket_bytes": 100_000}
    open_warehouse = partial(Warehouse, spark, tmp_path / "store", **options)
    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(90)] + [
        "soon",
        "2025-13-01",
    ]
    lines = [f"{sku},{day},1" for sku in range(250) for day in days]
    load = land_snapshots(open_warehouse(), tmp_path, *lines, lines[0])
    assert (load.keys_written, load.keys_inserted) == (23_000, 23_000)
    return open_warehouse


def land_two_nights(reopen, base_dir):
    for night in (1, 2):
        load = land_snapshots(
            reopen(), base_dir, f"{night},2025-01-01,5", f"new,2025-04-0{night},7"
        )
        assert (load.keys_written, load.keys_inserted) == (2, 1)
        assert reopen().read_raw(SNAPSHOTS).count() == 23_000 + night
    table = reopen().raw(SNAPSHOTS)
    assert (
        table.read().selectExpr("sum(int(on_hand_qty))").first()[0]
        == 22_998 + 2 * 5 + 2 * 7
    )
    return table


def test_initial_load_is_bucketed_once_and_incremental_loads_write_only_patches(
    spark, reopen, tmp_path
):
    initial_state = reopen().raw(SNAPSHOTS).state()
    assert (initial_state.buckets, initial_state.patches) == (4, ())
    state = land_two_nights(reopen, tmp_path).state()
    assert state.copy == initial_state.copy
    assert [spark.read.parquet(path.pattern).count() for path in state.patches] == [
        2,
        2,
    ]
    files = (tmp_path / "store" / "raw").rglob("*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in files) == 23_004


def test_new_key_count_prunes_partitions_and_columns(reopen, tmp_path):
    copy_dir = Path(str(reopen().raw(SNAPSHOTS).state().copy))
    partitions = sorted(path.name for path in copy_dir.glob("_month=*"))
    assert partitions == [
        f"_month={month}" for month in ("2025-01", "2025-02", "2025-03", "other")
    ]

    with unreadable(copy_dir.rglob("*.parquet")):
        load = land_snapshots(
            reopen(), tmp_path, *[f"{sku},2025-02-14,9" for sku in range(1000)]
        )
    with unreadable(
        file
        for file in copy_dir.rglob("*.parquet")
        if file.parent.name != partitions[1]
    ):
        assert (load.keys_written, load.keys_inserted) == (1000, 750)
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_physical_plan(load.find_new_keys())
    )
    assert set(",".join(read_schemas).split(",")) == {
        "sku_id:string",
        "snapshot_date:string",
    }
    assert (
        land_snapshots(
            reopen(), tmp_path, "999,2025-02-14,8", "0,later,8"
        ).keys_inserted
        == 1
    )


def test_partition_pruning_applies_to_pending_patches(spark, reopen, tmp_path):
    land_snapshots(
        reopen(), tmp_path, "x,2025-01-20,1", "x,2025-04-20,2", "x,someday,3"
    )
    land_snapshots(reopen(), tmp_path, "x,2025-01-20,4", "y,2025-04-20,5")
    table = reopen().raw(SNAPSHOTS)
    table_dir = Path(str(table.state().copy)).parent
    load = land_snapshots(reopen(), tmp_path, "y,2025-04-20,6", "z,2025-04-20,7")

    keys_df = create_small_df(spark, [(sku,) for sku in "wxyz"], "sku_id string")
    keys_df = keys_df.selectExpr("'2025-04-20' AS snapshot_date", "sku_id")
    pruned_files = [
        file
        for file in table_dir.rglob("*.parquet")
        if "2025-04" not in file.parent.name
    ]
    with unreadable(pruned_files):
        assert (load.keys_written, load.keys_inserted) == (2, 1)
        matched_rows = collect_sorted_rows(
            table.read(matching=keys_df), "sku_id", "on_hand_qty"
        )
        assert matched_rows == [("x", "2"), ("y", "6"), ("z", "7")]

    expected = [("2025-01-20", "4"), ("2025-04-20", "2"), ("someday", "3")]
    for _ in ("pending", "folded"):
        for df in (table.read(), spark.table(table.publish_view())):
            assert (
                collect_sorted_rows(
                    df.filter("sku_id = 'x'"), "snapshot_date", "on_hand_qty"
                )
                == expected
            )
        table.fold()


def test_empty_patch_on_partitioned_table_is_noop(spark, reopen):
    table = reopen().raw(SNAPSHOTS)
    table.fold()
    rows_before = collect_sorted_rows(spark.table(table.publish_view()))
    schema = ", ".join(map(" ".join, table.rule.patch_columns.items()))
    assert table.upsert(create_small_df(spark, [], schema)).isEmpty()
    assert collect_sorted_rows(spark.table(table.publish_view())) == rows_before
    assert table.read().count() == len(rows_before)


def test_preflight_and_land_support_multiline_csv(spark, tmp_path, caplog):
    existing = records(
        "sku_id description category", ("a", "old", "kept"), ("b", "same", None)
    )
    root = write_raw_tables(tmp_path / "store", skus=existing)
    csv_text = '# banner\nsku_id,description\r\na,"two\r\n\n# ""lines"""\r\nb,same\r\n"c\n",\r\n'
    drop_dir = write_files(tmp_path / "drop", {"skus.csv": csv_text})
    options = (
        "--warehouse",
        root,
        "--schema-prefix",
        "broken_",
        "--drop",
        drop_dir,
        "--multiline",
    )

    assert (
        main(["preflight", "--reports", str(tmp_path / "reports"), *options], spark)
        == 1
    )
    preview_df = (
        Warehouse(spark, tmp_path / "reports").table("preflight", "written_keys").read()
    )
    expected_changes = [("a", "update"), ("b", "unchanged"), ("c\n", "insert")]
    assert collect_sorted_rows(preview_df, "row_key", "change_type") == expected_changes
    for new_key_count in (1, 0):
        assert main(["land", "--count-new", *options], spark) == 0
        assert f"raw_skus: {new_key_count} new keys" in caplog.text
        assert collect_sorted_rows(
            spark.table("broken_raw.raw_skus"), "sku_id", "description", "category"
        ) == [
            ("a", 'two\r\n\n# "lines"', "kept"),
            ("b", "same", None),
            ("c\n", "", None),
        ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 1500,
            "spark.sql.files.openCostInBytes": 0,
        }
    )

    def make_numbered_lines(start, end):
        return "".join(f"{n}\r\n" for n in range(start, end))

    drop_dir = write_files(
        tmp_path,
        {
            "skus.csv": make_numbered_lines(1, 3001),
            "suppliers.csv/part-9": make_numbered_lines(1, 1001),
            "suppliers.csv/part-10": make_numbered_lines(1001, 1011),
        },
    )
    lines_df = csv_drop.read_lines(
        csv_drop.list_drop_files(spark, drop_dir), session_folder(spark)
    )
    assert lines_df.rdd.getNumPartitions() > 10
    numbered_lines = collect_sorted_rows(
        lines_df.filter("line_no > 0"), "line_no", "line_text"
    )
    assert numbered_lines == sorted(
        (n, str(n)) for n in [*range(1, 3001), *range(1, 1011)]
    )


def test_no_lines_are_lost_when_parallelism_changes_during_load(
    spark, tmp_path, configure, monkeypatch
):
    drop_dir = write_files(
        tmp_path, {"skus.csv": "".join(f"{n}\n" for n in range(1, 20_001))}
    )
    configure(
        {
            "spark.sql.files.openCostInBytes": 0,
            "spark.sql.leafNodeDefaultParallelism": 4,
        }
    )
    core_counts = iter([7, 3])
    materialize = csv_drop.materialize

    def materialize_and_change_parallelism(*args):
        materialized_df = materialize(*args)
        configure({"spark.sql.leafNodeDefaultParallelism": next(core_counts)})
        return materialized_df

    monkeypatch.setattr(csv_drop, "materialize", materialize_and_change_parallelism)
    lines_df = csv_drop.read_lines(
        csv_drop.list_drop_files(spark, drop_dir), session_folder(spark)
    )
    assert "FileScan text" not in get_physical_plan(lines_df)
    numbered_lines = collect_sorted_rows(
        lines_df.filter("line_no > 0"), "line_no", "line_text"
    )
    assert numbered_lines == [(n, str(n)) for n in range(1, 20_001)]


def test_rejects_drop_directories_with_ambiguous_order(spark, tmp_path):
    drop_dir = write_files(
        tmp_path, {"monday/skus.csv": "sku_id", "friday/skus.csv": "sku_id"}
    )
    with pytest.raises(ValueError, match="came first"):
        csv_drop.list_drop_files(spark, drop_dir)
