"""Live operational views of the webhook stream: throughput, put-away matching and stock positions.

An event can be updated at any time, including its date, type or SKU. Each view therefore retracts
the event's old values before applying the new ones.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.analytics.flow import dated_movements
from quayside.analytics.stock import latest_stock
from quayside.models.staging import stage
from quayside.operators.upsert import column_upsert_rule, row_upsert_rule
from quayside.period import LOAD_CLOCK
from quayside.schema import EVENTS, SNAPSHOTS
from quayside.session import run_concurrently
from quayside.sources.files import StoragePath
from quayside.sources.keyed import KeyedTable
from quayside.sources.tables import StoredTable
from quayside.sources.warehouse import KeyedTableSpec, Warehouse
from quayside.sources.webhooks import extract_event_records, validate_deliveries
from quayside.streaming.runner import MicroBatch, WebhookStream
from quayside.streaming.upserts import (
    IncrementalViewStream,
    KeyedTotals,
    PendingUpsert,
    define_totals_table,
    with_weight,
)

_MOVEMENT_KEY = ("sku_id", "reference_id")
_MATCH_COLUMNS = {
    "sku_id": "string",
    "reference_id": "string",
    "received_qty": "bigint",
    "putaway_qty": "bigint",
    "received_date": "date",
    "putaway_date": "date",
    "waiting_qty": "bigint",
    "dock_days": "int",
}
_POSITION_COLUMNS = {
    "sku_id": "string",
    "snapshot_date": "date",
    "on_hand_qty": "int",
    "received_qty": "bigint",
    "shipped_qty": "bigint",
    "position_qty": "bigint",
    "out_of_stock": "boolean",
}

STREAMED_EVENTS = KeyedTableSpec("live", "webhook_events", column_upsert_rule(EVENTS))
SCAN_TOTALS = define_totals_table(
    "putaway_scans",
    _MOVEMENT_KEY,
    {"event_type": "string", "event_ts": "date"},
    sums=["qty"],
)
MATCHES = KeyedTableSpec(
    "live",
    "putaway_matches",
    row_upsert_rule(_MATCH_COLUMNS, _MOVEMENT_KEY, keep="received_date IS NOT NULL"),
)
POSITIONS = KeyedTableSpec(
    "live", "stock_positions", row_upsert_rule(_POSITION_COLUMNS, ["sku_id"])
)


class LiveView(ABC):
    """A materialized view of the streamed events, stored in the ``live`` layer."""

    table: StoredTable | KeyedTable

    def is_outdated(self) -> bool:
        """Return whether an input other than the events has changed since the last rebuild."""
        return False

    @abstractmethod
    def rebuild(self, events: DataFrame) -> None:
        """Recompute the table from all staged events."""

    @abstractmethod
    def follow(self, delta_df: DataFrame, work_dir: StoragePath) -> None:
        """Incrementally update the table from one batch of weighted event changes."""


class DailyThroughput(LiveView):
    """Event and unit counts per day and type. Fully overwritten, as it has only four rows a day."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("live", "daily_throughput")

    def rebuild(self, events: DataFrame) -> None:
        self._store(self._terms(with_weight(events)))

    def follow(self, delta_df: DataFrame, work_dir: StoragePath) -> None:
        self._store(self.table.read().union(self._terms(delta_df)))

    def _terms(self, events: DataFrame) -> DataFrame:
        return dated_movements(events).selectExpr(
            "event_date",
            "event_type",
            "weight AS event_count",
            "weight * coalesce(qty, 0) AS total_qty",
        )

    def _store(self, measures_df: DataFrame) -> None:
        totals = measures_df.groupBy("event_date", "event_type").agg(
            F.sum("event_count").alias("event_count"),
            F.sum("total_qty").alias("total_qty"),
        )
        self.table.replace(totals.filter("event_count > 0"))


class PutawayMatches(LiveView):
    """Reconciles received and put-away quantities per SKU and movement.

    Min and max dates cannot be retracted, so affected movements are recomputed from an auxiliary
    table of totals per movement, type and day.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.keyed(MATCHES)
        self._days = KeyedTotals(warehouse, SCAN_TOTALS)

    def rebuild(self, events: DataFrame) -> None:
        matches = self._matches(self._days.rebuild(self._scans(events)))
        self.table.replace(matches.filter("received_date IS NOT NULL"))

    def follow(self, delta_df: DataFrame, work_dir: StoragePath) -> None:
        daily_totals = self._days.after(self._scans(delta_df), work_dir)
        writes = partial(self._days.commit, daily_totals), partial(
            self.table.upsert, self._matches(daily_totals)
        )
        run_concurrently(work_dir.spark, writes)

    def _scans(self, events: DataFrame) -> DataFrame:
        inbound_df = events.filter("event_type IN ('received', 'putaway')")
        return inbound_df.dropna(subset=["qty", "event_ts"])

    def _matches(self, days: DataFrame) -> DataFrame:
        def event_date_sql(event_type: str) -> str:
            return f"if(event_type = '{event_type}' AND row_count > 0, event_ts, NULL)"

        return (
            days.groupBy(*_MOVEMENT_KEY)
            .agg(
                _sum_qty("received"),
                _sum_qty("putaway"),
                F.expr(f"min({event_date_sql('received')}) AS received_date"),
                F.expr(f"max({event_date_sql('putaway')}) AS putaway_date"),
            )
            .selectExpr(
                "*",
                "greatest(0, received_qty - putaway_qty) AS waiting_qty",
                "datediff(putaway_date, received_date) AS dock_days",
            )
        )


class StockPositions(LiveView):
    """Each SKU's latest inventory snapshot plus later movements. Rebuilt when snapshots change."""

    _COUNT = ["sku_id", "snapshot_date", "on_hand_qty"]

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.keyed(POSITIONS)
        self._snapshots = warehouse.raw(SNAPSHOTS)
        self._counts_version = None

    def is_outdated(self) -> bool:
        return self._counts_version != self._snapshots.version()

    def rebuild(self, events: DataFrame) -> None:
        version = self._snapshots.version()
        latest_snapshots = latest_stock(stage(self._snapshots.read(), SNAPSHOTS))
        baseline_df = latest_snapshots.selectExpr(
            *self._COUNT, "0L AS received_qty", "0L AS shipped_qty"
        )
        self.table.replace(self._moved(baseline_df, with_weight(events), "left"))
        self._counts_version = version

    def follow(self, delta_df: DataFrame, work_dir: StoragePath) -> None:
        positions = self.table.read(matching=delta_df.select("sku_id").distinct())
        self.table.upsert(self._moved(positions, delta_df, "inner").hint("rebalance"))

    def _moved(
        self, positions: DataFrame, events: DataFrame, join_type: str
    ) -> DataFrame:
        # Pre-aggregate by day so that hot SKUs do not skew the join.
        daily_totals = (
            events.filter("event_type IN ('received', 'shipped')")
            .withColumn("qty", F.expr("weight * qty"))
            .groupBy("sku_id", "event_ts")
            .agg(_sum_qty("received").alias("came"), _sum_qty("shipped").alias("went"))
        )
        after_snapshot = "event_ts > snapshot_date"
        return (
            positions.join(daily_totals, "sku_id", join_type)
            .groupBy(self._COUNT)
            .agg(
                F.expr(
                    f"max(received_qty) + sum(if({after_snapshot}, came, 0)) AS received_qty"
                ),
                F.expr(
                    f"max(shipped_qty) + sum(if({after_snapshot}, went, 0)) AS shipped_qty"
                ),
            )
            .selectExpr(
                "*",
                "on_hand_qty + received_qty - shipped_qty AS position_qty",
                "position_qty <= 0 AS out_of_stock",
            )
        )


def _sum_qty(event_type: str) -> Column:
    return F.expr(
        f"coalesce(sum(qty) FILTER (WHERE event_type = '{event_type}'), 0)"
    ).alias(f"{event_type}_qty")


class LiveOperations(WebhookStream, IncrementalViewStream):
    """Upserts streamed events into a dedicated table and maintains the views derived from it."""

    name = "live_operations"

    def __init__(
        self,
        warehouse: Warehouse,
        clock: Callable[[], datetime],
        view_classes: Sequence[type[LiveView]] = (
            DailyThroughput,
            PutawayMatches,
            StockPositions,
        ),
    ):
        super().__init__(warehouse)
        self.events = warehouse.keyed(STREAMED_EVENTS)
        self._views = [view_cls(warehouse) for view_cls in view_classes]
        self._clock = clock
        self.events.create()
        self.catch_up()

    def handle(self, batch: MicroBatch) -> None:
        records = extract_event_records(validate_deliveries(batch.rows))
        work_dir = batch.work
        self.apply(
            work_dir,
            PendingUpsert.prepare(
                self.events, EVENTS, records, self._clock(), work_dir
            ),
        )

    def catch_up(self) -> None:
        super().catch_up()
        if outdated_views := [view for view in self._views if view.is_outdated()]:
            self._rebuild(outdated_views)

    def rebuild(self) -> None:
        self._rebuild(self._views)

    def follow(self, work_dir: StoragePath, events: PendingUpsert) -> None:
        delta_df = events.difference
        run_concurrently(
            self.spark,
            [partial(view.follow, delta_df, work_dir) for view in self._views],
        )

    def _rebuild(self, views: Sequence[LiveView]) -> None:
        events = stage(self.events.read(), EVENTS)
        run_concurrently(self.spark, [partial(view.rebuild, events) for view in views])


def _backfill_view(
    spark: SparkSession, location: str, view_cls: type[LiveView]
) -> DataFrame:
    warehouse = Warehouse.sandbox(spark, location)
    LiveOperations(warehouse, lambda: LOAD_CLOCK, [view_cls]).backfill(location)
    return view_cls(warehouse).table.read()


def stream_daily_throughput(spark: SparkSession, location: str) -> DataFrame:
    """Return event and unit counts per day and type, using only each event's final values."""
    return _backfill_view(spark, location, DailyThroughput)


def stream_putaway_matching(spark: SparkSession, location: str) -> DataFrame:
    """Match receipts to put-aways and return the outstanding quantity and dock dwell time."""
    return _backfill_view(spark, location, PutawayMatches)


def stream_stock_position(spark: SparkSession, location: str) -> DataFrame:
    """Return each SKU's latest inventory snapshot, adjusted for later receipts and shipments."""
    return _backfill_view(spark, location, StockPositions)
