"""Tests for keyed tables: upsert patches, compaction (``fold``), bucketing and version expiry."""

import random
import re
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from quayside.cli import main
from quayside.operators.frames import create_small_df
from quayside.operators.upsert import row_upsert_rule, collapse_to_patches
from quayside.period import LOAD_CLOCK
from quayside.plans.upkeep import expire_versions
from quayside.schema import ORDERS
from quayside.sources.keyed import KeyedTable
from quayside.sources.tables import MissingTableError
from quayside.sources.warehouse import KeyedTableSpec, Warehouse
from tests.support import records, collect_sorted_rows, shuffled_scans, write_raw_tables

COUNTS = KeyedTableSpec(
    "live", "counts", row_upsert_rule({"k": "string", "v": "int"}, ["k"], keep="v != 0")
)
RECORD_SCHEMA = """po_id string, supplier_id string, order_date string, promised_date string,
    status string, _supplied array<string>, _load_id bigint, _record_no bigint, _turn bigint"""


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a factory that reopens the same warehouse from disk and catalog state only."""
    root = tmp_path / "odd name [1], {2}"
    prefix = f"{tmp_path.name}_"
    return lambda **options: Warehouse(spark, root, schema_prefix=prefix, **options)


def counts(spark, *rows):
    return create_small_df(spark, rows, "k string, v int").coalesce(1)


def read_catalog_table(warehouse, name="live.counts"):
    return warehouse.spark.table(warehouse.schema_prefix + name)


def test_dataframe_and_view_match_before_and_after_compaction(spark, reopen):
    table = reopen().keyed(COUNTS)
    table.replace(counts(spark, ("a", 1), ("b", 1), ("c", 1), ("c", 2)))
    table.upsert(counts(spark, ("a", 2), ("d", 2)))
    assert collect_sorted_rows(read_catalog_table(reopen())) == [
        ("a", 2),
        ("b", 1),
        ("c", 1),
        ("c", 2),
        ("d", 2),
    ]
    table.upsert(counts(spark, ("b", 0), ("d", 0), ("c", 5)))
    table.upsert(counts(spark, ("a", 3), ("b", 3), ("b", 4)))

    expected = [("a", 3), ("b", 3), ("b", 4), ("c", 5)]
    keys_df = counts(spark, ("c", 0), ("d", 0), ("unknown", 0)).select("k")
    for patch_count in (3, 0):
        table = reopen().keyed(COUNTS)
        assert len(table.state().patches) == patch_count
        assert (
            collect_sorted_rows(table.read())
            == collect_sorted_rows(read_catalog_table(reopen()))
            == expected
        )
        assert collect_sorted_rows(table.read(matching=keys_df)) == [("c", 5)]
        version = table.version()
        table.fold()
        assert table.version() == version
    assert (
        collect_sorted_rows(spark.read.parquet(table.state().copy.pattern)) == expected
    )
    with pytest.raises(MissingTableError):
        reopen().table("live", "counts").read()


@pytest.mark.parametrize("folds_after", [(), (0, 3, 4)], ids=["pending", "folded"])
def test_patches_match_row_by_row_upserts(spark, reopen, folds_after):
    rng = random.Random(3)
    table = reopen().raw(ORDERS)
    columns = ORDERS.value_columns
    expected, latest_seqs = {}, {}
    for batch in range(8):
        landed_at = LOAD_CLOCK + timedelta(hours=rng.randrange(99))
        rows = []
        for load_id in sorted(rng.sample(range(90), 60)):
            key, seq = f"p{rng.randrange(70)}", load_id if batch % 3 else None
            supplied = rng.sample(columns, rng.randrange(4))
            values = {
                column: rng.choice([None, f"{batch}/{load_id}"]) for column in supplied
            }
            rows.append((key, *map(values.get, columns), supplied, load_id, 0, seq))
            expected.setdefault(key, dict.fromkeys(columns))["at"] = landed_at
            for column, value in values.items():
                if seq is None or seq >= latest_seqs.get((key, column), 0):
                    expected[key][column] = value
                    latest_seqs[key, column] = max(
                        seq or 0, latest_seqs.get((key, column), 0)
                    )
        table.upsert(
            collapse_to_patches(
                create_small_df(spark, rows[::-1], RECORD_SCHEMA), ORDERS, landed_at
            )
        )
        if batch in folds_after:
            table.fold()
    rows = sorted((key, *row.values()) for key, row in expected.items())
    assert collect_sorted_rows(reopen().read_raw(ORDERS)) == rows
    assert (
        collect_sorted_rows(read_catalog_table(reopen(), "raw.raw_purchase_orders"))
        == rows
    )


def test_reads_are_snapshot_isolated_from_upserts_and_compaction(spark, tmp_path):
    table = Warehouse(spark, tmp_path).keyed(COUNTS)
    table.replace(counts(spark, ("a", 1), ("b", 1)))
    table.upsert(counts(spark, ("b", 2)))
    snapshot_df = table.read()
    for value in range(1, 51):
        table.upsert(counts(spark, ("a", value)))
        if value % 25 == 0:
            table.fold()
    assert collect_sorted_rows(snapshot_df) == [("a", 1), ("b", 2)]
    assert collect_sorted_rows(table.read()) == [("a", 50), ("b", 2)]


def test_writes_are_atomic_and_labeled_upserts_are_idempotent(spark, reopen):
    table = reopen().keyed(COUNTS)
    table.upsert(counts(spark, ("a", 1)), "first")
    failing_df = spark.range(8).selectExpr(
        "'b' AS k", "if(id = 7, raise_error('disk full'), 2) AS v"
    )
    for write in (
        lambda: table.upsert(failing_df, "second"),
        lambda: table.replace(failing_df),
    ):
        with pytest.raises(PySparkException, match="disk full"):
            write()
    assert collect_sorted_rows(reopen().keyed(COUNTS).read()) == [("a", 1)]

    for label in ("second", "first", "second"):
        reopen().keyed(COUNTS).upsert(counts(spark, ("b", 2)), label)
    assert len(table.state().patches) == 2
    assert collect_sorted_rows(read_catalog_table(reopen())) == [("a", 1), ("b", 2)]


def test_patch_written_during_compaction_stays_pending(spark, reopen, monkeypatch):
    write_copy = KeyedTable._write_copy
    table = reopen().keyed(COUNTS)
    table.upsert(counts(spark, ("a", 1), ("b", 1)))

    def write_with_concurrent_upsert(*args):
        table.upsert(counts(spark, ("a", 2), ("c", 2)))
        write_copy(*args)

    monkeypatch.setattr(KeyedTable, "_write_copy", write_with_concurrent_upsert)
    reopen().keyed(COUNTS).fold()
    table.upsert(counts(spark, ("c", 3)))
    assert len(table.state().patches) == 2
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(read_catalog_table(reopen()))
        == [("a", 2), ("b", 1), ("c", 3)]
    )


def make_keyed_df(spark, start, stop):
    return spark.range(start, stop).selectExpr("sha1(string(id)) AS k", "1 AS v")


def test_compaction_shuffles_base_copy_only_when_rebucketing(
    spark, reopen, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": 30_000})
    table = reopen(bucket_bytes=20_000).keyed(COUNTS)
    written_dfs = []
    table.replace(make_keyed_df(spark, 0, 2000), expected_bytes=80_000)
    write_copy = table._write_copy
    monkeypatch.setattr(
        table,
        "_write_copy",
        lambda df, *args: (written_dfs.append(df), write_copy(df, *args)),
    )

    def upsert_and_compact(start, stop):
        table.upsert(make_keyed_df(spark, start, stop).coalesce(1))
        merged_df = table.read()
        table.fold()
        state = table.state()
        assert (
            sum(name.endswith(".parquet") for name in state.copy.names())
            <= 2 * state.buckets
        )
        assert table.read().count() == stop
        scans = map(shuffled_scans, (merged_df, written_dfs[-1]))
        return state.buckets, *[".copy_" in "".join(shuffled) for shuffled in scans]

    assert (
        upsert_and_compact(1900, 2100)
        == upsert_and_compact(2000, 2200)
        == (4, False, False)
    )
    num_buckets, *shuffle_flags = upsert_and_compact(2100, 9000)
    assert num_buckets > 16 and all(shuffle_flags)


def test_base_copy_is_reregistered_when_missing_from_catalog(spark, reopen):
    table = reopen().keyed(COUNTS)
    table.replace(counts(spark, ("a", 1), ("b", 1)))
    table.upsert(counts(spark, ("b", 2)))
    copies_schema = reopen().schema("copies")
    for entry in spark.catalog.listTables(copies_schema):
        spark.sql(f"DROP TABLE {copies_schema}.{entry.name}")
    assert collect_sorted_rows(reopen().keyed(COUNTS).read()) == [("a", 1), ("b", 2)]


def test_versions_expire_when_superseded_before_cutoff(spark, reopen):
    warehouse = reopen()
    table = warehouse.keyed(COUNTS)
    mart = warehouse.mart("plain")

    def write_both_tables(value):
        table.upsert(counts(spark, ("a", value)))
        table.fold()
        mart.replace(counts(spark, ("a", value)))
        return datetime.now(UTC) + timedelta(milliseconds=1)

    def list_expired(cutoff):
        paths = map(str, expire_versions(warehouse, cutoff))
        return sorted(
            " ".join(re.search(r"(\w+)/v0*(\d)-([a-z]+)", p).groups()) for p in paths
        )

    started_at = datetime.now(UTC)
    after_first = write_both_tables(1)
    after_second = write_both_tables(2)
    table.upsert(counts(spark, ("b", 3)))
    assert list_expired(started_at) == []
    assert list_expired(after_first) == ["counts 1 rows", "counts 2 patch"]
    assert list_expired(after_second)[2:] == [
        "counts 2 rows",
        "counts 3 patch",
        "plain 1 rows",
    ]
    assert all(folder.exists() for folder in expire_versions(warehouse, after_second))
    assert len(spark.catalog.listTables(warehouse.schema("copies"), "copy_*")) == 1
    assert collect_sorted_rows(read_catalog_table(warehouse)) == [("a", 2), ("b", 3)]


def test_cli_compacts_extract_into_buckets_and_never_expires_it(
    spark, tmp_path, capsys
):
    root = write_raw_tables(
        tmp_path / "store", purchase_orders=records("po_id", ("p1",))
    )
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / ORDERS.file_name).write_text("po_id\np2")
    options = "--warehouse", root, "--schema-prefix", "upkeep_"
    for command in (["land", "--drop", str(tmp_path / "drop")], ["fold"], ["expire"]):
        assert main([*command, *options], spark) == 0
    assert capsys.readouterr().out == ""
    assert main(["expire", "--days", "0", *options], spark) == 0
    assert re.findall(r"raw/(\w+)/v\d+-([a-z]+)", capsys.readouterr().out) == [
        (ORDERS.raw_name, "patch")
    ]
    assert Warehouse(spark, root).raw(ORDERS).state().buckets == 1
    assert collect_sorted_rows(
        spark.table("upkeep_raw.raw_purchase_orders"), "po_id"
    ) == [("p1",), ("p2",)]
