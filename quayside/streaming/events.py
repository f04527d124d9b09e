"""Streaming ingestion of webhook events."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.upsert import LOAD_IDS, collapse_to_patches
from quayside.period import LOAD_CLOCK
from quayside.plans.landing import REFUSED_LOADS
from quayside.schema import EVENTS
from quayside.session import run_concurrently
from quayside.sources.feed import refusals
from quayside.sources.warehouse import Warehouse
from quayside.sources.webhooks import (
    FEED_NAME,
    extract_event_records,
    validate_deliveries,
)
from quayside.streaming.runner import MicroBatch, WebhookStream

REJECTED_DELIVERIES = REFUSED_LOADS._replace(name="event_landing_refusals")


class EventIngestionStream(WebhookStream):
    """Appends each batch's patches to the raw event table and logs rejections without failing.

    Batches never read existing events, so their cost is independent of table size. Patches are
    written to one directory named after the batch label, so a retry detects them and skips the write.
    """

    name = "event_landing"

    def __init__(self, warehouse: Warehouse, clock: Callable[[], datetime]):
        super().__init__(warehouse)
        self.events = warehouse.raw(EVENTS)
        self.refusals = warehouse.keyed(REJECTED_DELIVERIES)
        self._clock = clock
        self.events.create()

    def handle(self, batch: MicroBatch) -> None:
        validated_df = validate_deliveries(batch.rows)
        patches = collapse_to_patches(
            extract_event_records(validated_df), EVENTS, self._clock()
        )
        rejected_df = refusals(FEED_NAME, validated_df).distinct()
        upsert_events = partial(self.events.upsert, patches, batch.label)
        run_concurrently(
            self.spark,
            [upsert_events, partial(self.refusals.upsert, rejected_df, batch.label)],
        )


def stream_land_events(
    spark: SparkSession, location: str, clock: datetime = LOAD_CLOCK
) -> DataFrame:
    """Stream the archived deliveries into a copy of the raw event table and return that table."""
    warehouse = Warehouse.sandbox(spark, location)
    EventIngestionStream(warehouse, lambda: clock).backfill(location)
    return warehouse.read_raw(EVENTS)


def stream_replay_events(
    spark: SparkSession, location: str, clock: datetime = LOAD_CLOCK
) -> DataFrame:
    """Stream the deliveries into an empty table across several restarts, then replay them all.

    Return each event with the ID of the last delivery that wrote it. The result matches that of a
    single uninterrupted run.
    """
    job = EventIngestionStream(Warehouse.scratch(spark), lambda: clock)
    inbox = job.backfill(location)
    job.run(inbox, progress="replay")
    return job.events.read().selectExpr(
        *EVENTS.columns, f"array_max({LOAD_IDS}) AS last_delivery_id"
    )
