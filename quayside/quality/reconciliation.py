"""Reconciliation between sources that independently record the same goods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.analytics.stock import stock_days
from quayside.functions.dates import daily_window
from quayside.models.lineage import read_models
from quayside.operators.frames import union_all


def with_expected_stock(
    snapshots_df: DataFrame, shipment_lines_df: DataFrame
) -> DataFrame:
    """Compute each snapshot's expected stock: prior-day stock plus receipts minus demand.

    ``expected_qty`` and ``unexplained_qty`` are null after a date gap or if a quantity is unknown.
    """
    window = daily_window("sku_id", "stock_date")
    is_consecutive = F.datediff("stock_date", F.lag("stock_date").over(window)) == 1
    return (
        stock_days(snapshots_df, shipment_lines_df)
        .withColumn(
            "previous_on_hand",
            F.when(is_consecutive, F.lag("on_hand_qty").over(window)),
        )
        .filter("has_snapshot")
        .withColumn(
            "net_qty", F.expr("previous_on_hand + received_qty - daily_demand_qty")
        )
        .selectExpr(
            "sku_id",
            "stock_date AS snapshot_date",
            "previous_on_hand",
            "received_qty",
            "daily_demand_qty",
            "if(net_qty < 0, 0, net_qty) AS expected_qty",
            "on_hand_qty",
            "on_hand_qty - expected_qty AS unexplained_qty",
        )
    )


def match_receipts_to_scans(
    shipment_lines_df: DataFrame, events_df: DataFrame
) -> DataFrame:
    """Compare booked, scanned and put-away quantities for each shipment and SKU."""
    booked_df = shipment_lines_df.filter("received_date IS NOT NULL").selectExpr(
        "shipment_id", "sku_id", "coalesce(received_qty, 0) AS booked_qty"
    )
    scanned_df = events_df.filter(
        "reference_type = 'shipment' AND event_type IN ('received', 'putaway')"
    ).selectExpr(
        "reference_id AS shipment_id",
        "sku_id",
        "if(event_type = 'received', coalesce(qty, 0), NULL) AS scanned_qty",
        "if(event_type = 'putaway', coalesce(qty, 0), NULL) AS putaway_qty",
    )
    status_sql = """
        CASE WHEN booked_qty IS NULL THEN 'not_booked'
             WHEN scanned_qty IS NULL THEN 'not_scanned'
             WHEN booked_qty != scanned_qty THEN 'qty_differs'
             WHEN putaway_qty IS DISTINCT FROM scanned_qty THEN 'putaway_differs'
             ELSE 'matched' END"""
    return (
        union_all([booked_df, scanned_df])
        .filter("shipment_id IS NOT NULL AND sku_id IS NOT NULL")
        .groupBy("shipment_id", "sku_id")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("booked_qty", "scanned_qty", "putaway_qty")
            ]
        )
        .withColumn("status", F.expr(status_sql))
    )


def inventory_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Return SKU-days with unexplained day-over-day variance: shrinkage, overages or miscounts."""
    inputs = read_models(
        spark, location, "stg_inventory_snapshots", "stg_shipment_lines"
    )
    return with_expected_stock(*inputs).filter("unexplained_qty != 0")


def receipt_event_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile booked receipts against the warehouse's receiving and put-away scans."""
    inputs = read_models(
        spark, location, "stg_shipment_lines", "stg_material_flow_events"
    )
    return match_receipts_to_scans(*inputs)
