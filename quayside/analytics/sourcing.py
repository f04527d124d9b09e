"""Sourcing network: groups of suppliers that could substitute for one another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.models.lineage import read_models
from quayside.operators.frames import union_all
from quayside.operators.graph import find_connected_components
from quayside.operators.joins import lookup_join
from quayside.sources.scratch import checkpoint


def group_suppliers(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Group suppliers into connected components by shared SKUs.

    Each row includes the group's sizes and the supplier's sole-source SKU count. The suppliers of a
    SKU are linked to the one with the lowest id, so n suppliers yield n edges, not n squared.
    """
    supplier_skus = checkpoint(
        lookup_join(order_lines, orders, "po_id", "inner")
        .select("supplier_id", "sku_id")
        .filter("supplier_id IS NOT NULL AND sku_id IS NOT NULL")
        .distinct()
    )
    skus = supplier_skus.groupBy("sku_id").agg(
        F.min("supplier_id").alias("representative"), F.count("*").alias("sources")
    )
    components = find_connected_components(
        lookup_join(supplier_skus, skus, "sku_id", "inner").select(
            "supplier_id", "representative"
        )
    )
    representatives = skus.selectExpr("representative AS supplier_id", "sources")
    suppliers = (
        union_all([supplier_skus.select("supplier_id"), representatives])
        .groupBy("supplier_id")
        .agg(
            F.count("sources").alias("skus"),
            F.expr("count_if(sources = 1) AS sole_source_skus"),
        )
        .join(
            components.withColumnRenamed("node", "supplier_id"), "supplier_id", "left"
        )
        .withColumn("group_id", F.coalesce("root", "supplier_id"))
    )
    group_sizes = suppliers.groupBy("group_id").agg(
        F.count("*").alias("group_suppliers"), F.sum("skus").alias("group_skus")
    )
    return lookup_join(suppliers, group_sizes, "group_id", "inner").select(
        "supplier_id", "group_id", "group_suppliers", "group_skus", "sole_source_skus"
    )


def sourcing_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return groups of potential substitute suppliers, including single-supplier groups."""
    inputs = read_models(
        spark, location, "stg_purchase_orders", "stg_purchase_order_lines"
    )
    return group_suppliers(*inputs)
