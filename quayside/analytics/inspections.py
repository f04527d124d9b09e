"""Incoming quality: inspection dispositions, SKU defect rankings and supplier defect trends."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.dates import trailing_sum
from quayside.models.kpis import DEFECT_PPM, totals
from quayside.models.lineage import read_models
from quayside.operators.running import RangePartitionedRows

# Lots at or above this defect rate are rejected; lots with a lower, nonzero rate are reworked.
REJECT_SHARE = 0.05

_INSPECTION_MEASURE_EXPRS = {
    "inspection_count": "1",
    "rejected_count": "if(disposition = 'reject', 1, 0)",
    "inspected_qty": "coalesce(inspected_qty, 0)",
    "defect_qty": "coalesce(defect_qty, 0)",
}


def derive_dispositions(
    inspections: DataFrame, reject_threshold: float = REJECT_SHARE
) -> DataFrame:
    """Derive accept, rework or reject from the defect rate, and flag mismatches with the source."""
    disposition_expr = f"""
        CASE WHEN inspected_qty IS NULL OR defect_qty IS NULL THEN NULL
             WHEN inspected_qty = 0 OR defect_qty = 0 THEN 'accept'
             WHEN try_divide(defect_qty, inspected_qty) < {reject_threshold}D THEN 'rework'
             ELSE 'reject' END"""
    return inspections.selectExpr(
        "inspection_id",
        f"{disposition_expr} AS derived_disposition",
        "disposition AS source_disposition",
        "derived_disposition != coalesce(disposition, '') AS differs",
    )


def rank_skus_by_defects(inspections: DataFrame, skus: DataFrame) -> DataFrame:
    """Rank inspected SKUs by descending defect rate within each category. Ties share a rank."""
    defect_rates = (
        totals(["sku_id"], (inspections, _INSPECTION_MEASURE_EXPRS))
        .filter("inspected_qty > 0")
        .join(skus, "sku_id")
        .select("sku_id", "category", *_INSPECTION_MEASURE_EXPRS, DEFECT_PPM.rounded())
    )
    return (
        RangePartitionedRows.of(
            defect_rates, "category", F.desc("defect_ppm"), "sku_id"
        )
        .with_sums({"place": "1"}, by=["category"])
        .with_sums({"place_in_tie": "1"}, by=["category", "defect_ppm"])
        .rows.selectExpr(
            *defect_rates.columns, "place - place_in_tie + 1 AS category_rank"
        )
    )


def trailing_defect_rates(inspections: DataFrame, days: int = 28) -> DataFrame:
    """Compute the defect rate over the trailing ``days`` days per supplier and inspection date."""
    valid_inspections = inspections.filter(
        "supplier_id IS NOT NULL AND inspection_date IS NOT NULL"
    )
    rolling_sum = partial(
        trailing_sum, by="supplier_id", day="inspection_date", days=days
    )
    rate = DEFECT_PPM._replace(
        name=f"defect_ppm_{days}d",
        numerator=f"defects_{days}d",
        denominator=f"inspected_{days}d",
    )
    return (
        totals(
            ["supplier_id", "inspection_date"],
            (valid_inspections, _INSPECTION_MEASURE_EXPRS),
        )
        .select(
            "supplier_id",
            "inspection_date",
            "inspection_count",
            rolling_sum("inspected_qty").alias(rate.denominator),
            rolling_sum("defect_qty").alias(rate.numerator),
        )
        .select("*", rate.rounded())
    )


def inspection_disposition(spark: SparkSession, location: str) -> DataFrame:
    """Compare each inspection's rule-based disposition with the one the inspector recorded."""
    return derive_dispositions(*read_models(spark, location, "stg_quality_inspections"))


def sku_defect_ranking(spark: SparkSession, location: str) -> DataFrame:
    """Return SKUs ranked by defect rate within their category."""
    inputs = read_models(spark, location, "stg_quality_inspections", "stg_skus")
    return rank_skus_by_defects(*inputs)


def defect_ppm_trend(spark: SparkSession, location: str) -> DataFrame:
    """Return each supplier's defects per million over a trailing four-week window."""
    return trailing_defect_rates(
        *read_models(spark, location, "fct_quality_inspections")
    )
