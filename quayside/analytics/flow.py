"""Material flow: derived movement events and metrics on recorded events."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.analytics.stock import lots_during, snapshots_during
from quayside.functions.dates import trailing_sum
from quayside.models.lineage import ModelRegistry, read_models
from quayside.operators.running import RangePartitionedRows
from quayside.operators.sizing import estimate_input_bytes, estimate_task_count
from quayside.period import HORIZON, Horizon
from quayside.schema import EVENT_TYPES
from quayside.sources.warehouse import Warehouse

# Pre-merge sketches in groups of this many adjacent tasks, so no single task merges them all.
_SKETCHES_PER_MERGE = 512


def derive_inbound_events(
    shipment_lines: DataFrame, horizon: Horizon, putaway_lag_days: int = 1
) -> DataFrame:
    """Derive a received and a put-away event for each lot.

    A put-away that would fall after the horizon uses the receipt date instead.
    """
    lagged_date = f"date_add(received_date, {putaway_lag_days})"
    putaway_date = (
        f"if({lagged_date} < DATE '{horizon.end}', {lagged_date}, received_date)"
    )
    stack_expr = f"stack(2, 'received', received_date, 'putaway', {putaway_date})"
    return (
        shipment_lines.filter(horizon.contains("received_date"))
        .selectExpr("*", f"{stack_expr} AS (event_type, event_ts)")
        .selectExpr(
            "shipment_line_id",
            "event_type",
            "sku_id",
            "bigint(received_qty) AS qty",
            "event_ts",
            "'shipment' AS reference_type",
            "shipment_id AS reference_id",
        )
    )


def derive_outbound_events(snapshots: DataFrame, horizon: Horizon) -> DataFrame:
    """Derive a picked and a shipped event per SKU and week with demand, dated at the week's end."""
    return (
        snapshots.filter(horizon.contains("snapshot_date"))
        .groupBy("sku_id", F.trunc("snapshot_date", "week").alias("monday"))
        .agg(F.sum("daily_demand_qty").alias("qty"))
        .filter("qty > 0")
        .selectExpr(
            "explode(array('picked', 'shipped')) AS event_type",
            "sku_id",
            "qty",
            f"least(date_add(monday, 6), DATE '{horizon.last_day}') AS event_ts",
            "'demand' AS reference_type",
            "concat('WK-', string(monday)) AS reference_id",
        )
    )


def combine_events(inbound: DataFrame, outbound: DataFrame) -> DataFrame:
    """Union inbound and outbound events into one log.

    Event ids are hashes of the event type and source key, so they are stable across replays.
    """
    common_cols = ("sku_id", "qty", "event_ts", "reference_type", "reference_id")
    events = inbound.withColumnRenamed("shipment_line_id", "source_key").unionByName(
        outbound.withColumn("source_key", F.expr("concat(sku_id, '|', reference_id)"))
    )
    return events.selectExpr(
        "sha1(concat(event_type, '|', source_key)) AS event_id",
        "event_type",
        "source_key",
        *common_cols,
    )


def dated_movements(events: DataFrame) -> DataFrame:
    """Keep events with a known type and a non-null ``event_ts``, renamed to ``event_date``."""
    known_events = events.filter(F.col("event_type").isin(*EVENT_TYPES))
    return known_events.filter("event_ts IS NOT NULL").withColumnRenamed(
        "event_ts", "event_date"
    )


def daily_throughput(events: DataFrame) -> DataFrame:
    """Count events, units and distinct SKUs per day and type, with a trailing 7-day unit total."""
    return (
        dated_movements(events)
        .groupBy("event_date", "event_type")
        .agg(
            F.count("*").alias("event_count"),
            F.expr("coalesce(sum(qty), 0) AS total_qty"),
            F.count_distinct("sku_id").alias("sku_count"),
        )
        .withColumn(
            "qty_7d", trailing_sum("total_qty", "event_type", "event_date", days=7)
        )
    )


def stock_ledger(events: DataFrame) -> DataFrame:
    """Return received and shipped events with a per-SKU entry number and running net quantity."""
    entries = (
        events.filter("event_type IN ('received', 'shipped') AND sku_id IS NOT NULL")
        .filter("qty IS NOT NULL AND event_ts IS NOT NULL")
        .selectExpr(
            "event_id",
            "sku_id",
            "event_ts",
            "if(event_type = 'received', 1L, -1L) * qty AS signed_qty",
        )
    )
    num_partitions = estimate_task_count(
        events.sparkSession, estimate_input_bytes(events)
    )
    ordered = RangePartitionedRows.of(
        entries, "sku_id", "event_ts", "event_id", slices=num_partitions
    )
    return ordered.with_sums(
        {"entry_no": "1", "net_qty": "signed_qty"}, by=["sku_id"]
    ).rows


def estimate_active_skus(
    events: DataFrame, days: int = 28, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct active SKUs per day and over the trailing ``days`` days (about 1% error).

    Each day is aggregated into one HyperLogLog sketch, and only sketches are merged across days.
    """
    daily_sketches = (
        events.filter("event_ts IS NOT NULL AND sku_id IS NOT NULL")
        .groupBy("event_ts")
        .agg(
            F.count("*").alias("event_count"),
            F.hll_sketch_agg(F.xxhash64("sku_id"), precision_bits).alias("sketch"),
        )
    )
    return (
        daily_sketches.selectExpr("*", f"explode(sequence(0, {days - 1})) AS age")
        .groupBy(F.expr("date_add(event_ts, age) AS event_date"))
        .agg(
            F.expr("max(event_count) FILTER (WHERE age = 0) AS event_count"),
            F.expr(
                "max(hll_sketch_estimate(sketch)) FILTER (WHERE age = 0) AS active_skus"
            ),
            F.expr(
                f"hll_sketch_estimate(hll_union_agg(sketch)) AS active_skus_{days}d"
            ),
        )
        .filter("event_count IS NOT NULL")
    )


def estimate_busiest_skus(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy hitters: every SKU with at least ``min_share`` of events, none below half that.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of all events, which is
    kept below a quarter of ``min_share``. The cutoff is the midpoint of the two bounds.
    """
    num_counters = math.ceil(16 / min_share)
    partial_sketches = (
        events.filter("sku_id IS NOT NULL")
        .selectExpr(
            "sku_id", f"spark_partition_id() DIV {_SKETCHES_PER_MERGE} AS task_group"
        )
        .groupBy("task_group")
        .agg(
            F.count("*").alias("events"),
            F.expr(f"approx_top_k_accumulate(sku_id, {num_counters}) AS sketch"),
        )
    )
    top_k = f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {math.ceil(2 / min_share)})"
    return (
        # Group by a constant so empty input yields no rows instead of an unreadable sketch.
        partial_sketches.groupBy(F.lit("all"))
        .agg(F.expr(f"{top_k} AS top"), F.sum("events").alias("total_events"))
        .selectExpr("inline(top) AS (sku_id, estimated_events)", "total_events")
        .filter(f"estimated_events >= {0.75 * min_share}D * total_events")
    )


def inbound_flow_events(
    spark: SparkSession, location: str, horizon: Horizon = HORIZON
) -> DataFrame:
    """Return a received and a put-away event for each received shipment line."""
    return derive_inbound_events(
        lots_during(ModelRegistry.at(spark, location), horizon), horizon
    )


def outbound_flow_events(
    spark: SparkSession, location: str, horizon: Horizon = HORIZON
) -> DataFrame:
    """Return weekly picked and shipped events derived from each SKU's daily demand."""
    return derive_outbound_events(
        snapshots_during(ModelRegistry.at(spark, location), horizon), horizon
    )


def flow_event_log(
    spark: SparkSession,
    location: str,
    horizon: Horizon = HORIZON,
    target: Warehouse | None = None,
) -> DataFrame:
    """Write the derived events to the ``flow_event_log`` mart, ordered by date and id."""
    models = ModelRegistry.at(spark, location)
    target = target or Warehouse.scratch(spark)
    event_log = combine_events(
        derive_inbound_events(lots_during(models, horizon), horizon),
        derive_outbound_events(snapshots_during(models, horizon), horizon),
    )
    return target.mart("flow_event_log").replace(
        event_log.orderBy("event_ts", "event_id")
    )


def flow_throughput(spark: SparkSession, location: str) -> DataFrame:
    """Return daily throughput per event type, with a trailing 7-day total."""
    return daily_throughput(*read_models(spark, location, "stg_material_flow_events"))


def event_stock_ledger(spark: SparkSession, location: str) -> DataFrame:
    """Return the stock ledger derived from the event log."""
    return stock_ledger(*read_models(spark, location, "stg_material_flow_events"))


def approx_active_skus(spark: SparkSession, location: str) -> DataFrame:
    """Return approximate active SKU counts per day and over the trailing four weeks."""
    return estimate_active_skus(
        *read_models(spark, location, "stg_material_flow_events")
    )


def approx_busiest_skus(spark: SparkSession, location: str) -> DataFrame:
    """Return the SKUs with the most warehouse movements, with approximate event counts."""
    return estimate_busiest_skus(
        *read_models(spark, location, "stg_material_flow_events")
    )
