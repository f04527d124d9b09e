"""Purchase orders: status, promised dates, quantities, backlog and spend."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.dates import daily_window, days_so_far
from quayside.functions.ratios import rounded_ratio
from quayside.models.kpis import DAYS_PER_YEAR
from quayside.models.lineage import read_models
from quayside.operators.joins import lookup_join
from quayside.period import HORIZON, Horizon

# Demand follows a yearly sine wave that rises through its mean on this day of the year.
SEASON_START_DAY = 80
SEASON_AMPLITUDE = 0.35

_ORDER_TABLES = ("stg_purchase_orders", "stg_purchase_order_lines")


def derive_status(order_progress: DataFrame) -> DataFrame:
    """Derive order status: closed if it has lines and all are fully received, otherwise open."""
    return order_progress.selectExpr(
        "po_id",
        "line_count",
        "full_lines",
        "if(line_count > 0 AND full_lines = line_count, 'closed', 'open') AS derived_status",
        "status AS source_status",
        "derived_status IS DISTINCT FROM status AS differs",
    )


def derive_promised_dates(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Add the supplier's promised lead time to the order date. Null if outside years 1 to 9999."""
    promised_date_expr = """
        CASE WHEN promised_lead_time_days BETWEEN datediff(DATE '0001-01-01', order_date)
                                              AND datediff(DATE '9999-12-31', order_date)
             THEN date_add(order_date, promised_lead_time_days) END"""
    return lookup_join(orders, suppliers, "supplier_id").selectExpr(
        "po_id",
        "supplier_id",
        "order_date",
        "promised_date",
        f"{promised_date_expr} AS derived_promised_date",
        "datediff(promised_date, derived_promised_date) AS gap_days",
    )


def suggest_quantities(
    orders: DataFrame,
    order_lines: DataFrame,
    snapshots: DataFrame,
    cover_days: int = 14,
    amplitude: float = SEASON_AMPLITUDE,
) -> DataFrame:
    """Suggest a quantity per line to meet ``cover_days`` of seasonally adjusted mean demand."""
    demand = (
        snapshots.groupBy("sku_id")
        .agg(
            F.sum("daily_demand_qty").alias("total"),
            F.count("daily_demand_qty").alias("days"),
        )
        .filter("days > 0")
    )
    lines = lookup_join(
        order_lines, orders.filter("order_date IS NOT NULL"), "po_id", "inner"
    )
    angle = f"2 * pi() * (dayofyear(order_date) - {SEASON_START_DAY}) / {DAYS_PER_YEAR}"
    return lookup_join(lines, demand, "sku_id", "inner").selectExpr(
        "po_line_id",
        "sku_id",
        "order_date",
        "ordered_qty",
        "total / days AS base_demand",
        f"1 + {amplitude}D * sin({angle}) AS season",
        f"greatest(1, bigint(rint(total * {cover_days} / days * season))) AS suggested_qty",
    )


def in_full_rates(
    orders: DataFrame,
    order_lines: DataFrame,
    shipment_lines: DataFrame,
    due_before: date,
) -> DataFrame:
    """Count due and on-time in-full (OTIF) lines and orders per supplier, with the OTIF rate."""
    due_orders = orders.filter(
        f"supplier_id IS NOT NULL AND promised_date < DATE '{due_before}'"
    )
    due_lines = (
        lookup_join(order_lines.filter("ordered_qty > 0"), due_orders, "po_id", "inner")
        .join(_receipts_per_line_and_day(shipment_lines), "po_line_id", "left")
        .groupBy("po_line_id", "po_id", "supplier_id", "ordered_qty")
        .agg(
            F.expr(
                "sum(received_qty) FILTER (WHERE received_date <= promised_date) AS in_time"
            )
        )
    )
    order_totals = due_lines.groupBy("supplier_id", "po_id").agg(
        F.count("*").alias("due"), F.expr("count_if(in_time >= ordered_qty) AS met")
    )
    return (
        order_totals.groupBy("supplier_id")
        .agg(
            F.sum("due").alias("due_lines"),
            F.sum("met").alias("met_lines"),
            F.count("*").alias("due_orders"),
            F.expr("count_if(met = due) AS met_orders"),
        )
        .withColumn("otif_rate", rounded_ratio("met_orders", "due_orders", 4))
    )


def daily_backlog(
    orders: DataFrame,
    order_lines: DataFrame,
    shipment_lines: DataFrame,
    horizon: Horizon,
) -> DataFrame:
    """Compute end-of-day open lines, open units and overdue units per supplier.

    To avoid exploding each line into one row per open day, deltas are summed per supplier and day,
    and the running totals are then forward-filled over days with no change.
    """
    measures = ("open_lines", "open_qty", "overdue_qty")
    daily_deltas = (
        _backlog_changes(orders, order_lines, shipment_lines, horizon)
        .withColumn("day", F.greatest("day", F.lit(horizon.start)))
        .filter(horizon.contains("day"))
        .groupBy("supplier_id", "day")
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
    next_change = F.coalesce(
        F.lead("day").over(daily_window("supplier_id", "day")), F.lit(horizon.end)
    )
    running_window = days_so_far("supplier_id", "day")
    return (
        daily_deltas.withColumns(
            {name: F.sum(name).over(running_window) for name in measures}
            | {"next_change": next_change}
        )
        .filter("open_lines > 0")
        .selectExpr(
            "*", "explode(sequence(0, datediff(next_change, day) - 1)) AS days_later"
        )
        .selectExpr("supplier_id", "day + days_later AS backlog_date", *measures)
    )


def _backlog_changes(
    orders: DataFrame,
    order_lines: DataFrame,
    shipment_lines: DataFrame,
    horizon: Horizon,
) -> DataFrame:
    """Return backlog deltas: positive when a line is placed or overdue, negative on receipt."""
    valid_orders = orders.filter("supplier_id IS NOT NULL AND order_date IS NOT NULL")
    receipts = _receipts_per_line_and_day(shipment_lines.filter("received_qty > 0"))
    overdue_from = f"coalesce(date_add(promised_date, 1), DATE '{horizon.end}')"
    line_receipts = (
        lookup_join(
            order_lines.filter("ordered_qty > 0"), valid_orders, "po_id", "inner"
        )
        .join(receipts, "po_line_id", "left")
        .fillna({"received_qty": 0})
        .withColumn(
            "total",
            F.sum("received_qty").over(days_so_far("po_line_id", "received_date")),
        )
        .selectExpr(
            "*",
            f"greatest(order_date, {overdue_from}) AS overdue_from",
            "bigint(total = received_qty) AS opens",
            "least(total, ordered_qty) - least(total - received_qty, ordered_qty) AS served",
            "bigint(served > 0 AND total >= ordered_qty) AS closes",
        )
    )
    return line_receipts.selectExpr(
        "supplier_id",
        """stack(4,
            order_date, opens, opens * ordered_qty, 0L,
            overdue_from, 0L, 0L, opens * ordered_qty,
            greatest(received_date, order_date), -closes, -served, 0L,
            greatest(received_date, overdue_from), 0L, 0L, -served
        ) AS (day, open_lines, open_qty, overdue_qty)""",
    )


def _receipts_per_line_and_day(shipment_lines: DataFrame) -> DataFrame:
    return (
        shipment_lines.filter("received_date IS NOT NULL")
        .groupBy("po_line_id", "received_date")
        .agg(F.sum("received_qty").alias("received_qty"))
    )


def monthly_price_variance(
    orders: DataFrame, order_lines: DataFrame, skus: DataFrame
) -> DataFrame:
    """Compare spend at order prices with spend at SKU unit costs, per supplier and order month."""
    valid_orders = orders.filter("supplier_id IS NOT NULL AND order_date IS NOT NULL")
    priced_lines = order_lines.filter(
        "ordered_qty IS NOT NULL AND unit_price IS NOT NULL"
    )
    costed_lines = lookup_join(
        priced_lines, skus.filter("unit_cost IS NOT NULL"), "sku_id", "inner"
    )
    return (
        lookup_join(costed_lines, valid_orders, "po_id", "inner")
        .groupBy("supplier_id", F.trunc("order_date", "month").alias("month"))
        .agg(
            F.count("*").alias("line_count"),
            *[
                F.expr(
                    f"CAST(sum(ordered_qty * ({price})) AS DECIMAL(38, 2)) AS {name}"
                )
                for name, price in [
                    ("spend", "unit_price"),
                    ("standard_spend", "unit_cost"),
                    ("price_variance", "unit_price - unit_cost"),
                ]
            ],
        )
    )


def po_status(spark: SparkSession, location: str) -> DataFrame:
    """Compare each order's status derived from receipts with the status reported by the source."""
    return derive_status(*read_models(spark, location, "int_po_progress"))


def po_promised_date(spark: SparkSession, location: str) -> DataFrame:
    """Compare each order's recorded promised date with the one derived from supplier lead time."""
    inputs = read_models(spark, location, "stg_purchase_orders", "stg_suppliers")
    return derive_promised_dates(*inputs)


def seasonal_order_quantity(spark: SparkSession, location: str) -> DataFrame:
    """Return a seasonally adjusted quantity for each order line."""
    inputs = read_models(spark, location, *_ORDER_TABLES, "stg_inventory_snapshots")
    return suggest_quantities(*inputs)


def on_time_in_full(
    spark: SparkSession, location: str, horizon: Horizon = HORIZON
) -> DataFrame:
    """Return the fraction of each supplier's due orders delivered on time and in full."""
    inputs = read_models(spark, location, *_ORDER_TABLES, "stg_shipment_lines")
    return in_full_rates(*inputs, due_before=horizon.end)


def open_order_backlog_daily(
    spark: SparkSession, location: str, horizon: Horizon = HORIZON
) -> DataFrame:
    """Return end-of-day open and overdue units per supplier."""
    inputs = read_models(spark, location, *_ORDER_TABLES, "stg_shipment_lines")
    return daily_backlog(*inputs, horizon)


def purchase_price_variance(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly spend per supplier and its variance from standard cost."""
    return monthly_price_variance(
        *read_models(spark, location, *_ORDER_TABLES, "stg_skus")
    )
