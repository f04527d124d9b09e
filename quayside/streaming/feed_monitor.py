"""Webhook feed monitoring: data quality metrics and gaps in activity."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.casts import try_cast_sql
from quayside.functions.dates import hours_between, utc_date, utc_hour
from quayside.operators.frames import create_small_df
from quayside.schema import ColumnType
from quayside.sources.feed import field_text_sql
from quayside.sources.warehouse import Warehouse
from quayside.sources.webhooks import DELIVERY_SCHEMA, validate_deliveries
from quayside.streaming.runner import MicroBatch, WebhookStream

log = logging.getLogger(__name__)

# An event arriving more than this many days after its event date has missed the next daily run.
LATE_AFTER_DAYS = 1
STALE_AFTER_HOURS = 48


class HourlyTotals:
    """Maintains aggregates of deduplicated deliveries per UTC hour.

    Deliveries are appended to a ledger partitioned by day. Duplicates fall in the same hour, so a
    batch recomputes only the affected hours and skips the day's other files using Parquet statistics.
    Rows without a valid timestamp stay in the ledger and are logged, but are not aggregated.
    """

    def __init__(self, warehouse: Warehouse, name: str, aggregates: Sequence[Column]):
        self.table = warehouse.table("live", name)
        self._ledger = warehouse.root / "live" / f"{name}_ledger"
        self._aggregates = aggregates

    def start(self, empty_df: DataFrame) -> None:
        if not self.table.exists():
            self.table.replace(self._per_hour(empty_df))

    def add(self, deliveries: DataFrame) -> None:
        observation = Observation()
        entries = deliveries.withColumns(
            {
                "hour": F.floor(F.unix_seconds("received_at") / 3600),
                "day": F.unix_date(utc_date("received_at")),
            }
        ).observe(
            observation,
            F.expr("collect_set(hour) AS hours"),
            F.expr("count_if(hour IS NULL) AS lost"),
        )
        entries.write.parquet(str(self._ledger), mode="append", partitionBy="day")
        if null_timestamp_count := observation.get["lost"]:
            log.warning(
                "%d inbox lines have no readable received_at and count in no hour",
                null_timestamp_count,
            )
        if hours := list(observation.get["hours"]):
            partition_paths = [
                (self._ledger / f"day={day}").pattern
                for day in {h // 24 for h in hours}
            ]
            ledger_df = self._ledger.spark.read.schema(
                entries.drop("day").schema
            ).parquet(*partition_paths)
            affected_df = ledger_df.filter(f"hour IN ({', '.join(map(str, hours))})")
            self.table.merge(self._per_hour(affected_df.distinct()), ["hour_start"])

    def _per_hour(self, deliveries: DataFrame) -> DataFrame:
        by_hour = deliveries.groupBy(utc_hour("received_at").alias("hour_start"))
        return by_hour.agg(F.count("*").alias("deliveries"), *self._aggregates)


class FeedHealth(WebhookStream):
    """Maintains hourly counts of accepted, empty, rejected and late deliveries."""

    name = "feed_health"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        outcome_counts = [
            F.count_if(F.col("outcome") == outcome).alias(f"{outcome}_count")
            for outcome in ("accepted", "empty", "refused")
        ]
        late_count = F.expr("count_if(outcome = 'accepted' AND is_late) AS late_count")
        self.hours = HourlyTotals(warehouse, self.name, [*outcome_counts, late_count])
        self.hours.start(
            classify_deliveries(create_small_df(self.spark, [], DELIVERY_SCHEMA))
        )

    def handle(self, batch: MicroBatch) -> None:
        self.hours.add(classify_deliveries(batch.rows))


class FeedSessions(WebhookStream):
    """Maintains feed activity sessions, derived from the first and last delivery of each hour."""

    name = "feed_sessions"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        time_bounds = [
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        ]
        self.hours = HourlyTotals(warehouse, "feed_activity", time_bounds)
        self.hours.start(create_small_df(self.spark, [], DELIVERY_SCHEMA))
        self.sessions = warehouse.table("live", self.name)
        if not self.sessions.exists():
            self._store_sessions()

    def handle(self, batch: MicroBatch) -> None:
        self.hours.add(batch.rows.select("delivery_id", "received_at"))
        self._store_sessions()

    def _store_sessions(self) -> None:
        self.sessions.replace(sessionize_hours(self.hours.table.read()))


def classify_deliveries(deliveries: DataFrame) -> DataFrame:
    """Label each delivery with its ingestion ``outcome`` and flag late arrivals by event date."""
    outcome_sql = """
        CASE WHEN reason IS NOT NULL THEN 'refused'
             WHEN record_count = 0 THEN 'empty'
             ELSE 'accepted' END"""
    lag_days = F.datediff(
        utc_date("received_at"), F.expr(try_cast_sql(ColumnType.DATE, "event_ts"))
    )
    return (
        validate_deliveries(deliveries)
        .withColumn("event_ts", F.expr(field_text_sql("'event_ts'")))
        .select(
            "load_id",
            "received_at",
            F.expr(outcome_sql).alias("outcome"),
            (lag_days > LATE_AFTER_DAYS).alias("is_late"),
        )
    )


def sessionize_hours(hourly_df: DataFrame) -> DataFrame:
    """Split activity into sessions at gaps of over an hour, and report the gap before each session.

    Such a gap cannot fall within a single clock hour, so sorting the hourly aggregates is enough.
    The unpartitioned window covers fewer than 9,000 rows per year, regardless of delivery volume.
    """
    window = Window.orderBy("hour_start")
    gap_hours = hours_between(
        F.lag("last_received_at").over(window), "first_received_at"
    )
    return (
        hourly_df.withColumn("silence_hours", F.when(gap_hours > 1, gap_hours))
        .withColumn("session", F.count("silence_hours").over(window))
        .groupBy("session")
        .agg(
            F.min("first_received_at").alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
            F.sum("deliveries").alias("deliveries"),
            F.max("silence_hours").alias("silence_hours"),
        )
        .withColumn("stale", F.expr(f"(silence_hours > {STALE_AFTER_HOURS}) IS TRUE"))
        .drop("session")
    )


def stream_feed_health(spark: SparkSession, location: str) -> DataFrame:
    """Backfill and return hourly counts of accepted, empty, rejected and late deliveries."""
    job = FeedHealth(Warehouse.sandbox(spark, location))
    job.backfill(location)
    return job.hours.table.read()


def stream_feed_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Backfill and return feed sessions, flagging gaps that exceed the freshness threshold."""
    job = FeedSessions(Warehouse.sandbox(spark, location))
    job.backfill(location)
    return job.sessions.read()
