"""Inventory valuation and ageing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.analytics.stock import latest_stock
from quayside.models.kpis import DAYS_PER_YEAR
from quayside.models.lineage import read_models
from quayside.operators.frames import union_all
from quayside.operators.joins import as_of_join, lookup_join
from quayside.operators.recurrence import with_recurrence
from quayside.operators.running import RangePartitionedRows


def monthly_cost_turns(snapshots: DataFrame, skus: DataFrame) -> DataFrame:
    """Compute turns (annualised cost of goods / mean stock value) per SKU category and month."""
    valid_snapshots = snapshots.filter(
        "on_hand_qty IS NOT NULL AND daily_demand_qty IS NOT NULL"
    )
    daily_totals = (
        valid_snapshots.join(skus.filter("unit_cost IS NOT NULL"), "sku_id")
        .groupBy("category", "snapshot_date")
        .agg(
            F.expr("sum(daily_demand_qty * unit_cost) AS cost"),
            F.expr("sum(on_hand_qty * unit_cost) AS value"),
        )
    )
    return daily_totals.groupBy(
        "category", F.trunc("snapshot_date", "month").alias("month")
    ).agg(
        F.expr("int(count(*)) AS day_count"),
        F.expr("CAST(sum(cost) AS DECIMAL(38, 2)) AS cost_of_goods"),
        F.expr("double(sum(value)) / count(*) AS avg_inventory_value"),
        F.expr(
            f"try_divide(double(sum(cost)) * {DAYS_PER_YEAR}, double(sum(value)))"
        ).alias("inventory_turns"),
    )


def daily_stock_value(
    snapshots: DataFrame, skus: DataFrame, orders: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Value stock per day and ABC class at each SKU's as-of order price, or else its unit cost."""
    priced_lines = order_lines.filter("unit_price IS NOT NULL AND sku_id IS NOT NULL")
    prices = (
        lookup_join(
            priced_lines, orders.filter("order_date IS NOT NULL"), "po_id", "inner"
        )
        .groupBy("sku_id", F.col("order_date").alias("snapshot_date"))
        .agg(F.max_by("unit_price", "po_line_id").alias("unit_price"))
    )
    stock = snapshots.filter("on_hand_qty IS NOT NULL").select(
        "sku_id", "snapshot_date", "on_hand_qty"
    )
    return (
        as_of_join(stock, prices, "sku_id", "snapshot_date")
        .join(skus, "sku_id", "left")
        .withColumn("price", F.coalesce("unit_price", "unit_cost"))
        .groupBy("snapshot_date", "abc_class")
        .agg(
            F.count("*").alias("sku_count"),
            F.expr("count_if(price IS NULL) AS unpriced_skus"),
            F.expr(
                "CAST(coalesce(sum(on_hand_qty * price), 0) AS DECIMAL(38, 2)) AS stock_value"
            ),
        )
    )


def trace_stock_to_lots(snapshots: DataFrame, shipment_lines: DataFrame) -> DataFrame:
    """Allocate each SKU's latest on-hand stock to received lots, assuming FIFO consumption.

    Unmatched stock is allocated to an undated fallback lot, sized to cover the on-hand quantity.
    """
    stock = latest_stock(snapshots).select("sku_id", "snapshot_date", "on_hand_qty")
    stock = stock.filter("sku_id IS NOT NULL AND on_hand_qty > 0")
    receipts = shipment_lines.filter("received_qty > 0").select(
        "sku_id", "shipment_line_id", "received_date", "received_qty"
    )
    lots = union_all(
        [
            lookup_join(receipts, stock, "sku_id", "inner").filter(
                "received_date <= snapshot_date"
            ),
            stock.withColumn("received_qty", F.col("on_hand_qty")),
        ]
    )
    return (
        RangePartitionedRows.of(
            lots, "sku_id", F.desc("received_date"), F.desc("shipment_line_id")
        )
        .with_sums({"with_newer_lots": "received_qty"}, by=["sku_id"])
        .rows.selectExpr(
            "sku_id",
            "shipment_line_id",
            "received_date",
            "received_qty - greatest(0, with_newer_lots - on_hand_qty) AS remaining_qty",
            "datediff(snapshot_date, received_date) AS age_days",
        )
        .filter("remaining_qty > 0")
    )


def perpetual_average_cost(
    shipment_lines: DataFrame, order_lines: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Compute moving-average unit cost per SKU and receipt date.

    Each day's receipts are averaged with the previous day's on-hand stock, weighted by quantity.
    """
    lots = shipment_lines.filter(
        "sku_id IS NOT NULL AND received_date IS NOT NULL AND received_qty > 0"
    )
    prices = order_lines.filter("unit_price IS NOT NULL").select(
        "po_line_id", "unit_price"
    )
    opening_balances = snapshots.selectExpr(
        "sku_id",
        "date_add(snapshot_date, 1) AS received_date",
        "on_hand_qty AS opening_qty",
    )
    daily_receipts = (
        lookup_join(lots, prices, "po_line_id", "inner")
        .groupBy("sku_id", "received_date")
        .agg(
            F.sum("received_qty").alias("received_qty"),
            F.expr(
                "CAST(sum(received_qty * unit_price) AS DECIMAL(38, 2)) AS received_value"
            ),
        )
        .join(opening_balances, ["sku_id", "received_date"], "left")
        .withColumn("opening_qty", F.expr("greatest(opening_qty, 0L)"))
    )
    return with_recurrence(
        daily_receipts,
        "avg_unit_cost",
        by="sku_id",
        order="received_date",
        first="double(received_value) / received_qty",
        factor="opening_qty / (opening_qty + received_qty)",
        offset="double(received_value) / (opening_qty + received_qty)",
    )


def cost_based_turns(spark: SparkSession, location: str) -> DataFrame:
    """Return inventory turns based on cost of goods sold, per SKU category and month."""
    return monthly_cost_turns(
        *read_models(spark, location, "stg_inventory_snapshots", "stg_skus")
    )


def inventory_valuation(spark: SparkSession, location: str) -> DataFrame:
    """Return daily stock value per ABC class at the purchase price effective on each day."""
    stock_models = "stg_inventory_snapshots", "stg_skus"
    order_models = "stg_purchase_orders", "stg_purchase_order_lines"
    return daily_stock_value(
        *read_models(spark, location, *stock_models, *order_models)
    )


def fifo_stock_age(spark: SparkSession, location: str) -> DataFrame:
    """Return the age of current stock by lot, assuming FIFO consumption."""
    inputs = read_models(
        spark, location, "stg_inventory_snapshots", "stg_shipment_lines"
    )
    return trace_stock_to_lots(*inputs)


def moving_average_cost(spark: SparkSession, location: str) -> DataFrame:
    """Return the perpetual weighted-average unit cost of each SKU's stock."""
    model_names = (
        "stg_shipment_lines",
        "stg_purchase_order_lines",
        "stg_inventory_snapshots",
    )
    return perpetual_average_cost(*read_models(spark, location, *model_names))
