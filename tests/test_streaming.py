"""Tests for streaming jobs across restarts, crashes and replays. Invalid payloads are synthetic."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quayside.cli import main
from quayside.period import LOAD_CLOCK
from quayside.plans.landing import FeedSources, land
from quayside.plans.upkeep import compact_all_tables
from quayside.schema import EVENTS, SNAPSHOTS
from quayside.sources.archive import FeedArchive
from quayside.sources.files import StoragePath
from quayside.sources.warehouse import Warehouse
from quayside.streaming.events import EventIngestionStream
from quayside.streaming.feed_monitor import FeedHealth, FeedSessions
from quayside.streaming.operations import (
    MATCHES,
    POSITIONS,
    SCAN_TOTALS,
    DailyThroughput,
    LiveOperations,
    PutawayMatches,
    StockPositions,
)
from quayside.streaming.upserts import PendingUpsert
from tests.example import EXAMPLE
from tests.support import (
    LANDED,
    assert_matches_sql,
    get_physical_plan,
    records,
    collect_sorted_rows,
    unreadable,
    write_files,
    write_inbox,
    write_raw_tables,
)


def clock():
    return LOAD_CLOCK


def test_out_of_order_correction_survives_restart_and_replay(spark, tmp_path):
    def run_stream(deliveries, **options):
        job = EventIngestionStream(Warehouse(spark, tmp_path / "store"), clock)
        job.run(write_inbox(tmp_path / "inbox", deliveries), **options)
        return job

    run_stream({5: {"event_id": "e", "qty": None}, 6: '{"event_id": "cut'})
    resumed_job = run_stream({1: {"event_id": "e", "qty": 9, "sku_id": "a"}, 2: {}})
    assert collect_sorted_rows(
        resumed_job.events.read(), "event_id", "qty", "sku_id"
    ) == [("e", None, "a")]

    state = resumed_job.events.state()
    assert run_stream({}).events.state() == state

    replay_job = run_stream({}, progress="again", max_files=1)
    assert collect_sorted_rows(
        replay_job.warehouse.read_raw(EVENTS), "qty", "sku_id"
    ) == [(None, "a")]
    assert collect_sorted_rows(replay_job.refusals.read(), "load_id", "reason") == [
        (6, "malformed")
    ]


def test_backfill_and_stream_apply_deliveries_in_same_order(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "store")

    def run_backfill(name, deliveries):
        inbox = write_inbox(tmp_path / name, deliveries)
        land(warehouse, FeedSources(webhooks=inbox), LOAD_CLOCK, [EVENTS])

    run_backfill("first", {20: {"event_id": "e", "qty": 20}})
    inbox = write_inbox(
        tmp_path / "inbox", {15: {"event_id": "e", "qty": 15, "sku_id": "15"}}
    )
    EventIngestionStream(warehouse, clock).run(inbox)
    run_backfill("second", {10: {"event_id": "e", "sku_id": "10", "event_type": "10"}})
    events_df = warehouse.read_raw(EVENTS)
    assert collect_sorted_rows(events_df, "qty", "sku_id", "event_type") == [
        ("20", "15", "10")
    ]


def test_micro_batch_and_backfill_do_not_read_existing_events(
    spark, tmp_path, monkeypatch
):
    existing_events = records("event_id sku_id qty", ("e", "a", 1), ("f", "b", 1))
    warehouse = Warehouse(
        spark,
        write_raw_tables(tmp_path / "store", material_flow_events=existing_events),
    )
    job = EventIngestionStream(warehouse, clock)
    plans = []
    upsert = job.events.upsert

    def record_plan(patches_df, *args):
        plans.append(get_physical_plan(patches_df))
        return upsert(patches_df, *args)

    monkeypatch.setattr(job.events, "upsert", record_plan)
    backlog = write_inbox(tmp_path / "backlog", {20: {"event_id": "e", "qty": 20}})
    with unreadable((tmp_path / "store").rglob("*.parquet")):
        land(warehouse, FeedSources(webhooks=backlog), LOAD_CLOCK, [EVENTS])
    with unreadable((tmp_path / "store").rglob("*.parquet")):
        deliveries = {
            15: {"event_id": "e", "qty": 15},
            16: {"event_id": "f", "qty": 16},
        }
        job.run(write_inbox(tmp_path / "inbox", deliveries))
    assert len(plans) == 2 and not any(
        "Join" in plan or "/store/" in plan for plan in plans
    )
    assert collect_sorted_rows(warehouse.read_raw(EVENTS), "sku_id", "qty") == [
        ("a", "20"),
        ("b", "16"),
    ]


def test_micro_batches_write_each_event_once_and_replay_is_idempotent(spark, tmp_path):
    job = EventIngestionStream(Warehouse(spark, tmp_path / "store"), clock)
    for start in range(0, 500, 10):
        deliveries = {
            n: {"event_id": f"e{n % 400}", "qty": n} for n in range(start, start + 10)
        }
        inbox = write_inbox(tmp_path / "inbox", deliveries)
    job.run(inbox, max_files=1)

    files = (tmp_path / "store" / "raw").rglob("*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in files) == 500
    assert len(job.events.state().patches) == 50
    rows_before_replay = collect_sorted_rows(job.warehouse.read_raw(EVENTS))
    assert sorted(int(row[3]) for row in rows_before_replay) == list(range(100, 500))
    job.run(inbox, progress="again")
    assert len(job.events.state().patches) == 51
    assert collect_sorted_rows(job.warehouse.read_raw(EVENTS)) == rows_before_replay


def test_micro_batch_retry_keeps_committed_patches(spark, tmp_path, monkeypatch):
    job = EventIngestionStream(Warehouse(spark, tmp_path / "store"), clock)
    inbox = write_inbox(tmp_path / "inbox", {1: {"event_id": "e"}, 2: "ping"})

    def simulate_executor_loss(*_):
        raise OSError("lost")

    monkeypatch.setattr(job.refusals, "upsert", simulate_executor_loss)
    with pytest.raises(StreamingQueryException):
        job.run(inbox)
    committed_state = job.events.state()
    retry_job = EventIngestionStream(Warehouse(spark, tmp_path / "store"), clock)
    retry_job.run(inbox)
    assert (
        retry_job.events.state() == committed_state
        and len(committed_state.patches) == 1
    )
    assert collect_sorted_rows(retry_job.refusals.read(), "load_id") == [(2,)]


def test_live_tables_stay_correct_across_restarts_and_compactions(
    spark, tmp_path, unruly_data
):
    inbox = StoragePath(spark, tmp_path / "inbox.parquet")
    for _ in FeedArchive(spark, unruly_data).replay_deliveries(inbox, waves=2):
        warehouse = Warehouse(spark, tmp_path / "store", bucket_bytes=1000)
        job = LiveOperations(warehouse, clock, [PutawayMatches])
        job.run(inbox)
        for table in map(warehouse.keyed, (MATCHES, SCAN_TOTALS)):
            assert table.state().buckets and table.state().patches
        rows_before_compaction = collect_sorted_rows(warehouse.keyed(MATCHES).read())
        compact_all_tables(warehouse)
        assert job.events.state().buckets and not job.events.state().patches
    matches_df = warehouse.keyed(MATCHES).read()
    assert collect_sorted_rows(matches_df) == rows_before_compaction
    assert assert_matches_sql(matches_df, "stream_putaway_matching", unruly_data)


def test_running_job_picks_up_new_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("quayside.streaming.runner.IDLE_CHECK_SECONDS", 0.2)
    warehouse_dir = write_raw_tables(tmp_path / "store", **EXAMPLE)
    job = LiveOperations(Warehouse(spark, warehouse_dir), clock, [StockPositions])
    event = {"event_id": "e", "event_type": "received", "sku_id": "a", "qty": 5}
    inbox = write_inbox(tmp_path / "inbox", {1: event | {"event_ts": "2025-01-05"}})
    snapshot_csv = "sku_id,snapshot_date,on_hand_qty\na,2025-01-06,40"
    drop_dir = write_files(tmp_path / "drop", {SNAPSHOTS.file_name: snapshot_csv})

    def wait_for_position(expected):
        positions = job.warehouse.keyed(POSITIONS)
        deadline = time.time() + 60
        while ("a", expected) not in collect_sorted_rows(
            positions.read(), "sku_id", "position_qty"
        ):
            assert time.time() < deadline

    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(job.run, inbox, interval="1 second")
        try:
            wait_for_position(6 + 5)
            land(
                Warehouse(spark, warehouse_dir),
                FeedSources(drop=drop_dir),
                LOAD_CLOCK,
                [SNAPSHOTS],
            )
            wait_for_position(40)
        finally:
            for query in spark.streams.active:
                query.stop()
    future.result()


def test_feed_health_deduplicates_deliveries_and_logs_missing_timestamps(
    spark, tmp_path, caplog
):
    job = FeedHealth(Warehouse(spark, tmp_path / "store"))
    inbox = tmp_path / "inbox"
    on_time, late = (
        {"event_id": "e", "event_ts": day} for day in ("2025-06-29", "2025-06-28")
    )
    job.run(write_inbox(inbox, {1: on_time, 2: late, 3: {}, 4: "ping"}))
    write_inbox(inbox, {2: late, 5: late})
    write_inbox(inbox, {6: {"qty": 1}}, LANDED + timedelta(hours=1))
    job.run(write_files(inbox, {"torn.jsonl": '{"delivery_id": 7, "rece'}))
    assert collect_sorted_rows(job.hours.table.read()) == [
        (LANDED, 5, 3, 1, 1, 2),
        (LANDED + timedelta(hours=1), 1, 0, 0, 1, 0),
    ]
    assert "1 inbox lines have no readable received_at" in caplog.text


def test_crash_between_view_and_event_commits_does_not_double_count(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, write_raw_tables(tmp_path / "store", **EXAMPLE))
    job = LiveOperations(warehouse, clock)
    event = {"event_id": "e", "event_type": "received", "reference_id": "m", "qty": 5}
    inbox = write_inbox(
        tmp_path / "inbox", {1: event | {"sku_id": "a", "event_ts": "2025-02-01"}}
    )
    job.run(inbox)

    def simulate_executor_loss(_):
        raise OSError("lost")

    write_inbox(
        tmp_path / "inbox",
        {2: {"event_id": "e", "sku_id": "b", "event_ts": "2025-02-02"}},
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(PendingUpsert, "commit", simulate_executor_loss)
        job.run(inbox)
    job.run(inbox)

    def collect_view_rows(view_cls, *columns):
        return collect_sorted_rows(
            view_cls(Warehouse(spark, warehouse.root)).table.read(), *columns
        )

    assert collect_view_rows(DailyThroughput) == [(date(2025, 2, 2), "received", 1, 5)]
    assert collect_view_rows(PutawayMatches, "sku_id", "waiting_qty") == [("b", 5)]
    assert collect_view_rows(StockPositions, "sku_id", "position_qty") == [
        ("a", 6),
        ("b", 5),
    ]


def test_out_of_order_delivery_merges_two_sessions(spark, tmp_path):
    job = FeedSessions(Warehouse(spark, tmp_path / "store"))

    def ingest_and_collect_sessions(*hours):
        for hour in hours:
            write_inbox(tmp_path / "inbox", {hour: {}}, LANDED + timedelta(hours=hour))
        job.run(tmp_path / "inbox")
        sessions = collect_sorted_rows(job.sessions.read().drop("last_received_at"))
        return [session[1:] for session in sessions]

    assert ingest_and_collect_sessions(0, 2, 51) == [
        (1, None, False),
        (1, 2.0, False),
        (1, 49.0, True),
    ]
    assert ingest_and_collect_sessions(1, 2, 3) == [(4, None, False), (1, 48.0, False)]


def test_shipment_kpis_reflect_late_arriving_order_and_supplier_change(spark, tmp_path):
    warehouse_dir = tmp_path / "store"
    drop_dir = tmp_path / "night files"

    def ingest_and_collect_kpis(files):
        write_files(drop_dir, files)
        options = [
            "--warehouse",
            str(warehouse_dir),
            "--folder",
            str(drop_dir),
            "--schema-prefix",
            "docks_",
        ]
        assert main(["stream", "supplier-delivery", *options], spark) == 0
        kpis_df = spark.table("docks_live.supplier_delivery")
        return collect_sorted_rows(kpis_df, "supplier_id", "shipment_count", "otd_rate")

    order_csv = "po_id,supplier_id,promised_date\np,s1,2025-01-09"
    assert (
        ingest_and_collect_kpis(
            {"1/shipments.csv": "shipment_id,po_id,received_date\nh,p,2025-01-09"}
        )
        == []
    )
    assert ingest_and_collect_kpis({"2/purchase_orders.csv": order_csv}) == [
        ("s1", 1, 1.0)
    ]
    assert ingest_and_collect_kpis(
        {"3/purchase_orders.csv": "po_id,supplier_id\np,s2"}
    ) == [("s2", 1, 1.0)]
