"""Webhook source: each scanner request contains one material-flow event as a JSON payload."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.json_text import parse_flat_object
from quayside.operators.frames import with_column_evaluated_once
from quayside.schema import EVENTS, LANDED_AT
from quayside.sources.feed import (
    Feed,
    map_to_source_columns,
    json_record_sql,
    field_text_sql,
)
from quayside.sources.files import StoragePath

FEED_NAME = "webhook"

DELIVERY_SCHEMA = "delivery_id bigint, received_at timestamp, payload string"


def detect_inbox_format(path: str | StoragePath) -> str:
    """Return ``parquet`` for an inbox named ``*.parquet``, otherwise ``json`` (JSON Lines)."""
    return "parquet" if str(path).rstrip("/").endswith(".parquet") else "json"


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read webhook deliveries from the inbox log without deduplicating them."""
    return spark.read.load(
        StoragePath(spark, path).pattern,
        detect_inbox_format(path),
        DELIVERY_SCHEMA,
        recursiveFileLookup=True,
    )


def validate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse and validate each delivery as a load of one record, or zero for an empty object.

    ``payload`` is retained only for rejected deliveries.
    """
    allowed_columns = ", ".join(map(repr, [*EVENTS.columns, LANDED_AT]))
    reason_sql = f"""
        CASE WHEN names IS NULL OR load_id IS NULL THEN 'malformed'
             WHEN size(array_except(names, array({allowed_columns}))) > 0 THEN 'unknown_column'
             WHEN size(names) > 0 AND {field_text_sql("'event_id'")} IS NULL THEN 'null_key' END"""
    return (
        with_column_evaluated_once(deliveries, "members", parse_flat_object("payload"))
        .selectExpr(
            "delivery_id AS load_id",
            "received_at",
            "payload",
            *json_record_sql("members"),
        )
        .selectExpr(
            "*",
            f"'{EVENTS.raw_name}' AS table_name",
            "0 AS record_no",
            "if(size(names) > 0, 1L, 0L) AS record_count",
            f"{reason_sql} AS reason",
        )
        .withColumn("payload", F.expr("if(reason IS NULL, NULL, payload)"))
    )


def accepted_events(judged: DataFrame) -> DataFrame:
    """Filter validated deliveries to those that were accepted and contain an event."""
    return judged.filter("reason IS NULL AND record_count > 0").selectExpr(
        "*", "names AS supplied"
    )


def extract_event_records(judged: DataFrame) -> DataFrame:
    """Convert accepted events to the record format expected by the upsert."""
    return map_to_source_columns(accepted_events(judged), EVENTS, takes_turns=True)


def webhook_feed(deliveries: DataFrame, work: StoragePath) -> Feed:
    """Build a validated feed, materialized in ``work`` so each delivery is parsed only once."""
    validated_df = validate_deliveries(deliveries.distinct())
    return replace(
        Feed.of(FEED_NAME, [EVENTS], validated_df, accepted_events, work),
        takes_turns=True,
    )
