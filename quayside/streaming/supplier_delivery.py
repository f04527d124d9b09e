"""Streaming ingestion of order and shipment files, with incrementally updated delivery KPIs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from quayside.models import kpis
from quayside.models.facts import with_delivery_metrics
from quayside.models.lineage import ModelRegistry
from quayside.operators.upsert import row_upsert_rule
from quayside.period import LOAD_CLOCK
from quayside.plans.landing import REFUSED_LOADS, create_raw_tables
from quayside.schema import ORDERS, SHIPMENTS, SourceTable
from quayside.session import run_concurrently
from quayside.sources import csv_drop
from quayside.sources.archive import FeedArchive
from quayside.sources.feed import refusals
from quayside.sources.files import StoragePath
from quayside.sources.scratch import materialize, session_folder
from quayside.sources.warehouse import KeyedTableSpec, Warehouse
from quayside.streaming.runner import BACKFILL_BATCHES, MicroBatch
from quayside.streaming.upserts import (
    IncrementalViewStream,
    KeyedTotals,
    PendingUpsert,
    define_totals_table,
    with_weight,
)

_TABLES = (ORDERS, SHIPMENTS)
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_KPI_COLUMNS = {
    "supplier_id": "string",
    **dict.fromkeys(kpis.DELIVERY_TERMS, "bigint"),
    "otd_rate": "double",
    "avg_lead_time_days": "double",
}

DELIVERY_KPIS = KeyedTableSpec(
    "live",
    "supplier_delivery",
    row_upsert_rule(_KPI_COLUMNS, ["supplier_id"], keep="shipment_count > 0"),
)
RECEIPT_TOTALS = define_totals_table(
    "order_receipts", ["po_id"], {"received_date": "date"}
)
REJECTED_FILES = REFUSED_LOADS._replace(name="supplier_delivery_refusals")


class SupplierDeliveryStream(IncrementalViewStream):
    """Ingests new files from a drop directory and updates the KPIs of affected suppliers.

    The stream only discovers file paths. Contents are loaded with a batch read, so each file is
    validated as a whole and large files are split across tasks. KPIs are stored with their
    underlying totals, to which each batch adds its delta. Shipment counts are also maintained per
    order and receipt date, so a changed order needs only a key lookup rather than a table scan.
    """

    name = "supplier_delivery"

    def __init__(self, warehouse: Warehouse, clock: Callable[[], datetime]):
        super().__init__(warehouse)
        self.kpis = warehouse.keyed(DELIVERY_KPIS)
        self._receipts = KeyedTotals(warehouse, RECEIPT_TOTALS)
        self.refusals = warehouse.keyed(REJECTED_FILES)
        self._clock = clock
        create_raw_tables(warehouse, _TABLES)
        self.catch_up()

    def read(self, reader: DataStreamReader, folder: StoragePath) -> DataFrame:
        return reader.load(folder.pattern, "binaryFile", _FILE_LISTING_SCHEMA).select(
            "path"
        )

    def handle(self, batch: MicroBatch) -> None:
        # Safe to collect: a batch has at most ``max_files`` paths.
        files = csv_drop.identify_files(
            [row.path for row in batch.rows.collect()], _TABLES
        )
        if not files:
            return
        work_dir, load_time = batch.work, self._clock()
        feed = replace(
            csv_drop.build_csv_feed(csv_drop.read_lines(files, work_dir), work_dir),
            takes_turns=True,
        )

        def prepare_upsert(table: SourceTable) -> PendingUpsert:
            target = self.warehouse.raw(table)
            return PendingUpsert.prepare(
                target, table, feed.records(table), load_time, work_dir
            )

        log_rejections = partial(self.refusals.upsert, refusals(feed.name, feed.loads))
        orders, shipments, _ = run_concurrently(
            self.spark,
            [
                partial(prepare_upsert, ORDERS),
                partial(prepare_upsert, SHIPMENTS),
                log_rejections,
            ],
        )
        self.apply(work_dir, orders, shipments)

    def rebuild(self) -> None:
        models = ModelRegistry(self.warehouse)
        receipts = _row_count_as_weight(self._receipts.rebuild(models["stg_shipments"]))
        totals = _aggregate_by_supplier(
            _build_weighted_fact(receipts, with_weight(models["stg_purchase_orders"]))
        )
        self.kpis.replace(_with_measures(totals))

    def follow(
        self, work_dir: StoragePath, orders: PendingUpsert, shipments: PendingUpsert
    ) -> None:
        # Join the shipment delta to the old orders, then post-upsert shipments to the order delta.
        order_delta = orders.difference
        shipment_delta = shipments.difference.select("po_id", "received_date", "weight")
        old_orders = orders.rows_before(shipment_delta.select("po_id").distinct())
        old_shipments = _row_count_as_weight(
            self._receipts.table.read(order_delta.select("po_id"))
        )
        fact_delta = _build_weighted_fact(
            shipment_delta, with_weight(old_orders)
        ).union(
            _build_weighted_fact(old_shipments.unionByName(shipment_delta), order_delta)
        )
        supplier_delta, receipts = run_concurrently(
            self.spark,
            [
                partial(
                    materialize,
                    _aggregate_by_supplier(fact_delta),
                    work_dir / "supplier_difference",
                ),
                partial(self._receipts.after, shipment_delta, work_dir),
            ],
        )
        existing_totals = self.kpis.read(supplier_delta.select("supplier_id")).select(
            supplier_delta.columns
        )
        measure_exprs = {name: name for name in kpis.DELIVERY_TERMS}
        totals = kpis.totals(
            ["supplier_id"], (existing_totals.union(supplier_delta), measure_exprs)
        )
        update_kpis = partial(self.kpis.upsert, _with_measures(totals))
        run_concurrently(
            self.spark, [update_kpis, partial(self._receipts.commit, receipts)]
        )


def _row_count_as_weight(receipts: DataFrame) -> DataFrame:
    return receipts.withColumnRenamed("row_count", "weight")


def _build_weighted_fact(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    metrics_df = with_delivery_metrics(
        shipments, orders.withColumnRenamed("weight", "order_weight")
    )
    return metrics_df.selectExpr(
        "supplier_id", "lead_time_days", "is_on_time", "weight * order_weight AS weight"
    )


def _aggregate_by_supplier(fact_df: DataFrame) -> DataFrame:
    measure_exprs = {
        name: f"weight * coalesce({expr}, 0)"
        for name, expr in kpis.DELIVERY_TERMS.items()
    }
    return kpis.totals(
        ["supplier_id"], (fact_df.filter("supplier_id IS NOT NULL"), measure_exprs)
    )


def _with_measures(totals: DataFrame) -> DataFrame:
    return totals.select("*", kpis.ON_TIME_RATE.rounded(), kpis.LEAD_TIME.rounded())


def stream_supplier_delivery(
    spark: SparkSession, location: str, clock: datetime = LOAD_CLOCK
) -> DataFrame:
    """Stream the archived order and shipment files and return delivery KPIs per supplier."""
    job = SupplierDeliveryStream(Warehouse.sandbox(spark, location), lambda: clock)
    drop_dir = session_folder(spark) / "drop"
    for _ in FeedArchive(spark, location).replay_drop(
        drop_dir, _TABLES, BACKFILL_BATCHES
    ):
        job.run(drop_dir)
    return job.kpis.read().select(
        "supplier_id", "shipment_count", "otd_rate", "avg_lead_time_days"
    )
