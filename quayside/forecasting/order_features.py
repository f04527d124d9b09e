"""Order features that are available at the time the order is placed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.models.lineage import ModelRegistry
from quayside.operators.joins import lookup_join

TIERS = ("strategic", "preferred", "approved", "probationary")

# Fallback planned lead time when neither the order nor its supplier specifies one.
DEFAULT_PLANNED_DAYS = 30

ORDER_FEATURES = (
    "log1p(planned_days)",
    "log1p(planned_days) - log1p(usual_days)",
    "log1p(line_count)",
    "log1p(ordered_qty)",
    *[f"is_{tier}" for tier in TIERS],
)


def build_order_features(
    orders: DataFrame, order_lines: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return each order with the non-null input columns for ``ORDER_FEATURES``.

    Order status is excluded to avoid leakage, since it is set after the order is placed.
    """
    order_totals = order_lines.groupBy("po_id").agg(
        F.count("*").alias("line_count"),
        F.expr("sum(greatest(ordered_qty, 0)) AS ordered_qty"),
    )
    planned_days_sql = (
        f"coalesce(promised_days, promised_lead_time_days, {DEFAULT_PLANNED_DAYS})"
    )
    return lookup_join(
        orders.join(order_totals, "po_id", "left"), suppliers, "supplier_id"
    ).selectExpr(
        "po_id",
        "supplier_id",
        "order_date",
        "promised_date",
        "datediff(promised_date, order_date) AS promised_days",
        f"greatest({planned_days_sql}, 0) AS planned_days",
        "greatest(coalesce(promised_lead_time_days, planned_days), 0) AS usual_days",
        "coalesce(line_count, 0) AS line_count",
        "coalesce(ordered_qty, 0) AS ordered_qty",
        *[f"(tier RLIKE '(?i)^ *{tier} *$') IS TRUE AS is_{tier}" for tier in TIERS],
    )


def load_order_features(models: ModelRegistry) -> DataFrame:
    """Run ``build_order_features`` on a warehouse's staging tables."""
    return build_order_features(
        models["stg_purchase_orders"],
        models["stg_purchase_order_lines"],
        models["stg_suppliers"],
    )
