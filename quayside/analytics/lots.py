"""Lot traceability: link each lot to its supplier, carrier and inspections.

The quality mart attributes defects to a SKU's primary supplier. Recalls and claims need the
supplier that actually shipped the lot, which may be a second source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.models.kpis import DEFECT_PPM, totals
from quayside.models.lineage import read_models
from quayside.operators.joins import lookup_join
from quayside.sources.warehouse import Warehouse

_INPUT_TABLES = (
    "stg_shipment_lines",
    "stg_shipments",
    "stg_purchase_orders",
    "stg_skus",
    "stg_quality_inspections",
)
_INSPECTION_TOTALS = ("inspection_count", "inspected_qty", "defect_qty")


def trace_lots(
    lots: DataFrame,
    shipments: DataFrame,
    orders: DataFrame,
    skus: DataFrame,
    inspections: DataFrame,
) -> DataFrame:
    """Return one row per shipment line with its origin and inspection results.

    Orphaned and in-transit lines are included. Columns from an unmatched shipment, order or SKU are
    null. Quantities are summed over all of a lot's inspections. The latest inspection is chosen by
    date (nulls count as earliest), with ties broken by the highest id.
    """
    inspection_totals = inspections.groupBy("shipment_line_id").agg(
        F.count("*").alias("inspection_count"),
        F.sum("inspected_qty").alias("inspected_qty"),
        F.sum("defect_qty").alias("defect_qty"),
        F.max(F.struct("inspection_date", "inspection_id", "disposition")).alias(
            "last"
        ),
    )
    # Join the two header tables first, so the larger lots table is shuffled once for both.
    origins = lookup_join(
        shipments.select("shipment_id", "carrier", "po_id"),
        orders.select("po_id", "supplier_id"),
        "po_id",
    )
    with_inspections = lots.join(inspection_totals, "shipment_line_id", "left")
    with_origins = lookup_join(with_inspections, origins, "shipment_id")
    return lookup_join(
        with_origins, skus.select("sku_id", "primary_supplier_id"), "sku_id"
    ).selectExpr(
        "shipment_line_id",
        "shipment_id",
        "sku_id",
        "received_date",
        "received_qty",
        "carrier",
        "po_id",
        "supplier_id",
        "primary_supplier_id",
        "supplier_id != primary_supplier_id AS second_source",
        *[f"coalesce({name}, 0) AS {name}" for name in _INSPECTION_TOTALS],
        "last.disposition AS last_disposition",
    )


def reattribute_defects(traced_lots: DataFrame) -> DataFrame:
    """Compute each supplier's defect rate on the lots it shipped, and count misattributed defects.

    ``defects_charged_to_others`` counts defects in its lots of SKUs with another primary supplier.
    ``defects_of_others`` counts defects in second-source lots of SKUs for which it is primary.
    """
    misattributed_expr = "if(second_source, defect_qty, 0)"
    sender_measures = {
        "lot_count": "1",
        "inspected_qty": "inspected_qty",
        "defect_qty": "defect_qty",
        "defects_charged_to_others": misattributed_expr,
    }
    supplier_roles = traced_lots.selectExpr(
        "stack(2, supplier_id, true, primary_supplier_id, false) AS (supplier_id, is_sender)",
        "second_source",
        "inspected_qty",
        "defect_qty",
    ).filter("supplier_id IS NOT NULL AND (is_sender OR second_source)")
    measures = {
        name: f"if(is_sender, {expr}, 0)" for name, expr in sender_measures.items()
    }
    measures["defects_of_others"] = f"if(is_sender, 0, {misattributed_expr})"
    return totals(["supplier_id"], (supplier_roles, measures)).select(
        "*", DEFECT_PPM.rounded()
    )


def lot_trace(
    spark: SparkSession, location: str, target: Warehouse | None = None
) -> DataFrame:
    """Write each lot's actual supplier, carrier and inspection results to the lot trace mart."""
    traced_lots = trace_lots(*read_models(spark, location, *_INPUT_TABLES))
    return (target or Warehouse.scratch(spark)).mart("lot_trace").replace(traced_lots)


def delivered_defect_ppm(spark: SparkSession, location: str) -> DataFrame:
    """Return defect PPM by actual supplier, with counts of defects the marts misattribute."""
    return reattribute_defects(
        trace_lots(*read_models(spark, location, *_INPUT_TABLES))
    )
