"""Query entry points for each model, over the raw tables at ``location``.

Marts are materialized in a sandbox and read back. With ``strict``, staging views raise on a cast
failure instead of returning null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.models import kpis
from quayside.models.lineage import ModelRegistry
from quayside.models.staging import find_cast_failures
from quayside.operators.frames import union_all
from quayside.schema import TABLES
from quayside.sources.warehouse import Warehouse


def stg_suppliers(
    spark: SparkSession, location: str, strict: bool = False
) -> DataFrame:
    """Return the typed staging view of suppliers."""
    return ModelRegistry.at(spark, location, strict)["stg_suppliers"]


def stg_skus(spark: SparkSession, location: str, strict: bool = False) -> DataFrame:
    """Return the typed staging view of SKUs."""
    return ModelRegistry.at(spark, location, strict)["stg_skus"]


def stg_purchase_orders(
    spark: SparkSession, location: str, strict: bool = False
) -> DataFrame:
    """Return the typed staging view of purchase orders."""
    return ModelRegistry.at(spark, location, strict)["stg_purchase_orders"]


def stg_purchase_order_lines(
    spark: SparkSession, location: str, strict: bool = False
) -> DataFrame:
    """Return the typed staging view of purchase order lines."""
    return ModelRegistry.at(spark, location, strict)["stg_purchase_order_lines"]


def stg_shipments(
    spark: SparkSession, location: str, strict: bool = False
) -> DataFrame:
    """Return the typed staging view of shipments."""
    return ModelRegistry.at(spark, location, strict)["stg_shipments"]


def stg_shipment_lines(
    spark: SparkSession, location: str, strict: bool = False
) -> DataFrame:
    """Return the typed staging view of shipment lines."""
    return ModelRegistry.at(spark, location, strict)["stg_shipment_lines"]


def stg_quality_inspections(
    spark: SparkSession, location: str, strict: bool = False
) -> DataFrame:
    """Return the typed staging view of quality inspections."""
    return ModelRegistry.at(spark, location, strict)["stg_quality_inspections"]


def stg_inventory_snapshots(
    spark: SparkSession, location: str, strict: bool = False
) -> DataFrame:
    """Return the typed staging view of daily inventory snapshots that have a valid date."""
    return ModelRegistry.at(spark, location, strict)["stg_inventory_snapshots"]


def stg_material_flow_events(
    spark: SparkSession, location: str, strict: bool = False
) -> DataFrame:
    """Return the typed staging view of stock movements, which no mart exposes."""
    return ModelRegistry.at(spark, location, strict)["stg_material_flow_events"]


def staging_cast_failures(spark: SparkSession, location: str) -> DataFrame:
    """Return every raw value that strict staging would reject."""
    warehouse = Warehouse(spark, location)
    return union_all(
        find_cast_failures(warehouse.read_raw(table), table) for table in TABLES
    )


def int_po_line_fulfillment(spark: SparkSession, location: str) -> DataFrame:
    """Return shipped and received quantities and the first receipt date for each order line."""
    return ModelRegistry.at(spark, location)["int_po_line_fulfillment"]


def int_shipment_delivery(spark: SparkSession, location: str) -> DataFrame:
    """Return the shipment fact rows on demand, without materializing them."""
    return ModelRegistry.at(spark, location)["fct_shipments"]


def int_po_cycle(spark: SparkSession, location: str) -> DataFrame:
    """Return the closure date and cycle time of each order."""
    return ModelRegistry.at(spark, location)["int_po_cycle"]


def int_inspection_quality(spark: SparkSession, location: str) -> DataFrame:
    """Return each inspection with the supplier it is attributed to."""
    return ModelRegistry.at(spark, location)["int_inspection_quality"]


def int_inventory_daily(spark: SparkSession, location: str) -> DataFrame:
    """Return unrounded average demand and days of supply per SKU and day."""
    return ModelRegistry.at(spark, location)["int_inventory_daily"]


def dim_supplier(spark: SparkSession, location: str) -> DataFrame:
    """Build the supplier dimension: attributes and catalog size."""
    return ModelRegistry.in_sandbox(spark, location).publish("dim_supplier")


def dim_sku(spark: SparkSession, location: str) -> DataFrame:
    """Build the SKU dimension: attributes and the primary supplier's name."""
    return ModelRegistry.in_sandbox(spark, location).publish("dim_sku")


def fct_purchase_order_lines(spark: SparkSession, location: str) -> DataFrame:
    """Build the procurement fact table: value, fill rate and timing per order line."""
    return ModelRegistry.in_sandbox(spark, location).publish("fct_purchase_order_lines")


def fct_shipments(spark: SparkSession, location: str) -> DataFrame:
    """Build the shipment fact table: lead time and on-time status per shipment."""
    return ModelRegistry.in_sandbox(spark, location).publish("fct_shipments")


def fct_quality_inspections(spark: SparkSession, location: str) -> DataFrame:
    """Build the quality fact table: defects per million for each inspection."""
    return ModelRegistry.in_sandbox(spark, location).publish("fct_quality_inspections")


def fct_inventory_daily(spark: SparkSession, location: str) -> DataFrame:
    """Build the inventory fact table: days of supply per SKU and day."""
    return ModelRegistry.in_sandbox(spark, location).publish("fct_inventory_daily")


def kpi_supplier_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """Build supplier KPIs: on-time rate, lead time, fill rate, cycle time, defects and score."""
    return ModelRegistry.in_sandbox(spark, location).publish("kpi_supplier_scorecard")


def kpi_supplier_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Build delivery, fill rate and quality KPIs by supplier and month."""
    return ModelRegistry.in_sandbox(spark, location).publish("kpi_supplier_monthly")


def kpi_sku_inventory(spark: SparkSession, location: str) -> DataFrame:
    """Build SKU KPIs: inventory turns, days of supply and stockout frequency."""
    return ModelRegistry.in_sandbox(spark, location).publish("kpi_sku_inventory")


def supplier_ranking(spark: SparkSession, location: str) -> DataFrame:
    """Rank all suppliers by composite score, overall and within their tier."""
    scorecard = ModelRegistry.at(spark, location)["kpi_supplier_scorecard"]
    scores = scorecard.select("supplier_id", "supplier_name", "tier", "composite_score")
    return kpis.rank_suppliers(scores, within_tier=True)
