"""Stockout analytics: historical episodes, supplier attribution and projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.analytics.stock import latest_stock
from quayside.functions.dates import daily_window, days_so_far
from quayside.functions.ratios import widen_to_decimal
from quayside.models.facts import lines_with_receipts
from quayside.models.lineage import read_models
from quayside.operators.joins import as_of_join, lookup_join
from quayside.sources.scratch import checkpoint


def stockout_periods(snapshots: DataFrame) -> DataFrame:
    """Return one row per period of consecutive days on which a SKU is flagged out of stock."""
    sku_window = daily_window("sku_id", "snapshot_date")
    has_next_day = (
        F.datediff(F.lead("snapshot_date").over(sku_window), "snapshot_date") == 1
    )
    return (
        snapshots.withColumn(
            "recovers", has_next_day & ~F.lead("in_stockout").over(sku_window)
        )
        .filter("in_stockout")
        # Gaps and islands: date minus row number is constant across consecutive days.
        .withColumn(
            "spell", F.unix_date("snapshot_date") - F.row_number().over(sku_window)
        )
        .groupBy("sku_id", "spell")
        .agg(
            F.min("snapshot_date").alias("start_date"),
            F.max("snapshot_date").alias("end_date"),
            F.expr("int(count(*)) AS day_count"),
            F.expr("coalesce(sum(daily_demand_qty), 0) AS demand_qty"),
            F.expr("any(recovers IS TRUE) AS recovered"),
        )
        .drop("spell")
    )


def project_stockouts(
    snapshots: DataFrame,
    orders: DataFrame,
    order_lines: DataFrame,
    shipment_lines: DataFrame,
    days_ahead: int = 45,
) -> DataFrame:
    """Project each SKU's stockout date, assuming mean demand and on-time arrival of open orders.

    The stockout falls in the first interval between arrivals that exhausts the supply, or else
    after the last arrival. This needs only one row per arrival date, not one per projected day.
    """
    open_lines = lookup_join(
        lines_with_receipts(order_lines, shipment_lines),
        orders.filter("status = 'open'"),
        "po_id",
        "inner",
    )
    arrivals = open_lines.groupBy(
        F.col("sku_id").alias("due_sku"), "promised_date"
    ).agg(F.expr("sum(greatest(0, ordered_qty - received_qty)) AS arriving"))
    days_until_due_sql = "datediff(promised_date, snapshot_date)"

    def days_of_supply_sql(inbound_sql: str) -> str:
        available_qty_sql = widen_to_decimal(
            f"greatest(0, on_hand_qty + {inbound_sql})"
        )
        return (
            f"({available_qty_sql} * demand_days + total_demand - 1) DIV total_demand"
        )

    projection = (
        latest_stock(snapshots)
        .filter("total_demand > 0")
        .join(
            arrivals,
            F.expr(
                f"due_sku = sku_id AND {days_until_due_sql} BETWEEN 1 AND {days_ahead}"
            ),
            "left",
        )
        .withColumn(
            "arrived", F.sum("arriving").over(days_so_far("sku_id", "promised_date"))
        )
        .withColumn("covered", F.expr(days_of_supply_sql("arrived - arriving")))
        .groupBy(
            "sku_id", "snapshot_date", "on_hand_qty", "total_demand", "demand_days"
        )
        .agg(
            F.expr("coalesce(sum(arriving), 0) AS inbound_qty"),
            F.expr(
                f"min(covered) FILTER (WHERE covered < {days_until_due_sql}) AS first_gap"
            ),
        )
        .withColumn(
            "days_left",
            F.coalesce("first_gap", F.expr(days_of_supply_sql("inbound_qty"))),
        )
    )
    return projection.selectExpr(
        "sku_id",
        "snapshot_date",
        "on_hand_qty",
        "total_demand / demand_days AS avg_daily_demand",
        "inbound_qty",
        f"if(days_left <= {days_ahead}, snapshot_date + int(days_left), NULL) AS stockout_date",
    )


def attribute_stockouts(snapshots: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Count, per supplier, the SKU stockout days on which it had an overdue line for that SKU.

    To avoid a range join between days and order lines, each overdue period's totals are computed
    as the difference between the SKU's running totals at the two period boundaries.
    """
    cumulative_window = days_so_far("sku_id", "day")
    running_totals = (
        snapshots.filter("in_stockout")
        .withColumnRenamed("snapshot_date", "day")
        .select(
            "sku_id",
            "day",
            F.count("*").over(cumulative_window).alias("days_so_far"),
            F.sum("daily_demand_qty").over(cumulative_window).alias("demand_so_far"),
        )
    )
    boundaries = checkpoint(_overdue_periods(order_lines)).selectExpr(
        "supplier_id", "sku_id", "stack(2, after, -1, through, 1) AS (day, sign)"
    )
    boundary_totals = as_of_join(
        boundaries.select("sku_id", "day").distinct(), running_totals, "sku_id", "day"
    )
    sku_totals = (
        lookup_join(boundaries, boundary_totals, ["sku_id", "day"])
        .groupBy("supplier_id", "sku_id")
        .agg(
            F.expr("sum(sign * days_so_far) AS days"),
            F.expr("coalesce(sum(sign * demand_so_far), 0) AS demand"),
        )
        .filter("days > 0")
    )
    return sku_totals.groupBy("supplier_id").agg(
        F.sum("days").alias("stockout_days"),
        F.count("*").alias("sku_count"),
        F.sum("demand").alias("demand_qty"),
    )


def _overdue_periods(order_lines: DataFrame) -> DataFrame:
    """Return non-overlapping overdue intervals (``after``, ``through``] per supplier and SKU."""
    last_overdue_day_sql = "coalesce(date_sub(received_date, 1), DATE '9999-12-31')"
    preceding_window = daily_window(
        ["supplier_id", "sku_id"], "promised_date"
    ).rowsBetween(Window.unboundedPreceding, -1)
    return (
        order_lines.filter("supplier_id IS NOT NULL AND sku_id IS NOT NULL")
        .filter(f"promised_date < {last_overdue_day_sql}")
        .groupBy("supplier_id", "sku_id", "promised_date")
        .agg(F.expr(f"max({last_overdue_day_sql}) AS through"))
        .withColumn(
            "after",
            F.greatest("promised_date", F.max("through").over(preceding_window)),
        )
        .filter("after < through")
    )


def stockout_episodes(spark: SparkSession, location: str) -> DataFrame:
    """Return contiguous stockout periods per SKU, with their duration and total demand."""
    return stockout_periods(*read_models(spark, location, "stg_inventory_snapshots"))


def stockout_outlook(spark: SparkSession, location: str) -> DataFrame:
    """Project stockouts per SKU over the next 45 days."""
    order_models = (
        "stg_purchase_orders",
        "stg_purchase_order_lines",
        "stg_shipment_lines",
    )
    return project_stockouts(
        *read_models(spark, location, "stg_inventory_snapshots", *order_models)
    )


def stockouts_from_late_orders(spark: SparkSession, location: str) -> DataFrame:
    """Count stockout days that coincide with a supplier's overdue order for the same SKU."""
    inputs = read_models(
        spark, location, "stg_inventory_snapshots", "fct_purchase_order_lines"
    )
    return attribute_stockouts(*inputs)
