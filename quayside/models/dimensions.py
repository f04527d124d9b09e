"""The supplier and SKU dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import lookup_join
from quayside.operators.sizing import with_join_hint


def supplier_dimension(suppliers: DataFrame, skus: DataFrame) -> DataFrame:
    """Build the supplier dimension, with SKU counts by primary supplier."""
    sku_counts = skus.groupBy(F.col("primary_supplier_id").alias("supplier_id")).agg(
        F.count("*").alias("sku_count")
    )
    return suppliers.join(sku_counts, "supplier_id", "left").fillna({"sku_count": 0})


def sku_dimension(skus: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Build the SKU dimension, with the primary supplier's name (null if unmatched)."""
    supplier_names = suppliers.selectExpr(
        "supplier_id AS primary_supplier_id", "supplier_name AS primary_supplier_name"
    )
    return lookup_join(
        skus, with_join_hint(supplier_names), "primary_supplier_id"
    ).select(
        "sku_id",
        "description",
        "category",
        "primary_supplier_id",
        "primary_supplier_name",
        "unit_cost",
        "unit_of_measure",
        "abc_class",
    )
