"""The four fact tables and the non-materialised intermediate models they are built from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.ratios import rounded_ratio
from quayside.operators.joins import lookup_join
from quayside.operators.sizing import with_join_hint, repartition_by_size

_LEAD_TIME_EXPR = "datediff(received_date, order_date) AS lead_time_days"
_ON_TIME_EXPR = "received_date <= promised_date AS is_on_time"


def lines_with_receipts(order_lines: DataFrame, shipment_lines: DataFrame) -> DataFrame:
    """Add shipped and received totals and the first and last receipt dates to each order line."""
    receipts = shipment_lines.groupBy("po_line_id").agg(
        F.sum("shipped_qty").alias("shipped_qty"),
        F.sum("received_qty").alias("received_qty"),
        F.min("received_date").alias("received_date"),
        F.max("received_date").alias("last_received_date"),
    )
    return order_lines.join(with_join_hint(receipts), "po_line_id", "left").fillna(
        {"shipped_qty": 0, "received_qty": 0}
    )


def line_fulfillment(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join ``lines_with_receipts`` to orders and compute fill rate and delivery metrics.

    Delivery metrics use the first receipt. A zero or null ordered quantity has a fill rate of 1.
    """
    return lookup_join(lines, with_join_hint(orders), "po_id", "inner").selectExpr(
        "po_line_id",
        "po_id",
        "supplier_id",
        "sku_id",
        "order_date",
        "promised_date",
        "received_date",
        "ordered_qty",
        "shipped_qty",
        "received_qty",
        "unit_price",
        "least(1D, try_divide(received_qty, ordered_qty) + 0D) AS line_fill_rate",
        _LEAD_TIME_EXPR,
        _ON_TIME_EXPR,
    )


def order_line_fact(fulfillment: DataFrame) -> DataFrame:
    """Build the order line fact table by adding the ordered value to ``line_fulfillment``."""
    columns = fulfillment.columns
    line_value = "CAST(ordered_qty * unit_price AS DECIMAL(38, 2)) AS line_value"
    columns.insert(columns.index("unit_price") + 1, line_value)
    return fulfillment.selectExpr(*columns)


def order_progress(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``lines_with_receipts`` totals to each order, plus cycle time for closed orders.

    The source status is used as is, so an open order can have a closure date but no cycle time.
    """
    order_totals = lines.groupBy("po_id").agg(
        F.count("*").alias("line_count"),
        F.expr("count_if(received_qty >= ordered_qty) AS full_lines"),
        F.sum("ordered_qty").alias("ordered_qty"),
        F.sum("received_qty").alias("received_qty"),
        F.max("last_received_date").alias("closure_date"),
    )
    cycle_time = (
        "CASE WHEN status = 'closed' THEN datediff(closure_date, order_date) END"
    )
    return (
        orders.join(with_join_hint(order_totals), "po_id", "left")
        .fillna({"line_count": 0, "full_lines": 0})
        .withColumn("cycle_time_days", F.expr(cycle_time))
    )


def order_cycle(progress: DataFrame) -> DataFrame:
    """Return each order with its closure date and cycle time, dropping the line totals."""
    return progress.drop("line_count", "full_lines", "ordered_qty", "received_qty")


def with_delivery_metrics(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join shipments to orders and add lead time and an on-time flag.

    A shipment received on the promised date counts as on time.
    """
    with_orders = lookup_join(shipments, with_join_hint(orders), "po_id", "inner")
    return with_orders.selectExpr("*", _LEAD_TIME_EXPR, _ON_TIME_EXPR)


def shipment_fact(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the shipment fact table from the published columns of ``with_delivery_metrics``."""
    return with_delivery_metrics(shipments, orders).select(
        "shipment_id",
        "po_id",
        "supplier_id",
        "carrier",
        "order_date",
        "promised_date",
        "ship_date",
        "received_date",
        "lead_time_days",
        "is_on_time",
    )


def attributed_inspections(inspections: DataFrame, skus: DataFrame) -> DataFrame:
    """Attribute inspections to the SKU's primary supplier, regardless of who delivered the lot.

    Inspections with no matching SKU are dropped.
    """
    primary_suppliers = skus.selectExpr("sku_id", "primary_supplier_id AS supplier_id")
    return lookup_join(
        inspections, with_join_hint(primary_suppliers), "sku_id", "inner"
    ).select(
        "inspection_id",
        "shipment_line_id",
        "sku_id",
        "supplier_id",
        "inspection_date",
        "inspected_qty",
        "defect_qty",
        "disposition",
    )


def inspection_fact(inspections: DataFrame) -> DataFrame:
    """Add defects per million units inspected to ``attributed_inspections``."""
    ppm = rounded_ratio("defect_qty * 1000000L", "greatest(inspected_qty, 0)", 1)
    return inspections.withColumn("defect_ppm", ppm)


def daily_supply(snapshots: DataFrame) -> DataFrame:
    """Add the SKU's all-time average demand and days of supply to each snapshot, unrounded."""
    return _with_demand_totals(snapshots).selectExpr(
        *snapshots.columns,
        "try_divide(total_demand, demand_days) AS avg_daily_demand",
        "try_divide(on_hand_qty * demand_days, greatest(total_demand, 0)) AS days_of_supply",
    )


def inventory_fact(snapshots: DataFrame) -> DataFrame:
    """Build the inventory fact table: ``daily_supply`` with a SKU-day key and exact rounding."""
    return _with_demand_totals(snapshots).select(
        F.expr("concat(sku_id, '|', string(snapshot_date)) AS inventory_day_key"),
        *snapshots.columns,
        rounded_ratio("total_demand", "demand_days", 2).alias("avg_daily_demand"),
        days_of_supply("on_hand_qty"),
    )


def days_of_supply(on_hand_col: str) -> Column:
    """Return on-hand quantity divided by average daily demand, or null if there is no demand.

    Requires the ``total_demand`` and ``demand_days`` columns.
    """
    ratio = rounded_ratio(
        f"{on_hand_col} * demand_days", "greatest(total_demand, 0)", 1
    )
    return ratio.alias("days_of_supply")


def _with_demand_totals(snapshots: DataFrame) -> DataFrame:
    # Window partitions stay bounded because each SKU has at most one snapshot per day.
    sku_window = Window.partitionBy("sku_id")
    return repartition_by_size(snapshots, "sku_id").withColumns(
        {
            "total_demand": F.sum("daily_demand_qty").over(sku_window),
            "demand_days": F.count("daily_demand_qty").over(sku_window),
        }
    )
