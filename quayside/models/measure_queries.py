"""Single-KPI queries that let a dashboard panel scan only the tables its metric needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.models import kpis
from quayside.models.lineage import ModelRegistry

_SUPPLIER_KEY = ["supplier_id"]
_SUPPLIER_MONTH_KEY = ["supplier_id", "month"]


def supplier_otd_rate(spark: SparkSession, location: str) -> DataFrame:
    """Return the fraction of each supplier's shipments that arrived by the promised date."""
    shipments = ModelRegistry.at(spark, location)["fct_shipments"]
    totals = kpis.totals(_SUPPLIER_KEY, (shipments, kpis.DELIVERY_TERMS))
    return totals.select(*_SUPPLIER_KEY, "shipment_count", kpis.ON_TIME_RATE.rounded())


def supplier_lead_time(spark: SparkSession, location: str) -> DataFrame:
    """Return the average days from order to receipt per supplier."""
    shipments = ModelRegistry.at(spark, location)["fct_shipments"]
    totals = kpis.totals(_SUPPLIER_KEY, (shipments, kpis.DELIVERY_TERMS))
    return totals.select(*_SUPPLIER_KEY, kpis.LEAD_TIME.rounded())


def supplier_fill_rate(spark: SparkSession, location: str) -> DataFrame:
    """Return units received / units ordered per supplier. Over-receipts can push this above 1."""
    lines = ModelRegistry.at(spark, location)["fct_purchase_order_lines"]
    totals = kpis.totals(_SUPPLIER_KEY, (lines, kpis.FILL_TERMS))
    return totals.select(*_SUPPLIER_KEY, kpis.FILL_RATE.rounded())


def supplier_po_cycle_time(spark: SparkSession, location: str) -> DataFrame:
    """Return the average days from order to last receipt per supplier, for closed orders only."""
    closed_orders = ModelRegistry.at(spark, location)["int_po_cycle"].filter(
        "cycle_time_days IS NOT NULL"
    )
    totals = kpis.totals(_SUPPLIER_KEY, (closed_orders, kpis.CYCLE_TERMS))
    return totals.select(*_SUPPLIER_KEY, kpis.CYCLE_TIME.rounded())


def supplier_defect_ppm(spark: SparkSession, location: str) -> DataFrame:
    """Return defects per million inspected units across each supplier's SKUs."""
    inspections = ModelRegistry.at(spark, location)["fct_quality_inspections"]
    totals = kpis.totals(_SUPPLIER_KEY, (inspections, kpis.QUALITY_TERMS))
    return totals.select(*_SUPPLIER_KEY, kpis.DEFECT_PPM.rounded())


def monthly_delivery(spark: SparkSession, location: str) -> DataFrame:
    """Return on-time rate and lead time by supplier and receipt month."""
    shipments = kpis.with_month(
        ModelRegistry.at(spark, location)["fct_shipments"], "received_date"
    )
    totals = kpis.totals(_SUPPLIER_MONTH_KEY, (shipments, kpis.DELIVERY_TERMS))
    return totals.select(
        *_SUPPLIER_MONTH_KEY,
        "shipment_count",
        kpis.ON_TIME_RATE.rounded(),
        kpis.LEAD_TIME.rounded(),
    )


def monthly_fill_rate(spark: SparkSession, location: str) -> DataFrame:
    """Return fill rate by supplier and the month of each order line's first receipt."""
    lines = kpis.with_month(
        ModelRegistry.at(spark, location)["fct_purchase_order_lines"], "received_date"
    )
    totals = kpis.totals(
        _SUPPLIER_MONTH_KEY, (lines.filter("month IS NOT NULL"), kpis.FILL_TERMS)
    )
    return totals.select(*_SUPPLIER_MONTH_KEY, kpis.FILL_RATE.rounded())


def monthly_defect_ppm(spark: SparkSession, location: str) -> DataFrame:
    """Return defects per million by supplier and inspection month."""
    inspections = ModelRegistry.at(spark, location)["fct_quality_inspections"]
    inspections_with_month = kpis.with_month(inspections, "inspection_date")
    totals = kpis.totals(
        _SUPPLIER_MONTH_KEY, (inspections_with_month, kpis.QUALITY_TERMS)
    )
    return totals.select(*_SUPPLIER_MONTH_KEY, kpis.DEFECT_PPM.rounded())


def sku_inventory_turns(spark: SparkSession, location: str) -> DataFrame:
    """Return annualized inventory turns per SKU."""
    return ModelRegistry.at(spark, location)["kpi_sku_inventory"].select(
        "sku_id", "inventory_turns"
    )


def sku_days_of_supply(spark: SparkSession, location: str) -> DataFrame:
    """Return days of supply per SKU: latest on-hand stock divided by average daily demand."""
    inventory = ModelRegistry.at(spark, location)["kpi_sku_inventory"]
    return inventory.select("sku_id", "current_on_hand", "days_of_supply")


def sku_stockout_frequency(spark: SparkSession, location: str) -> DataFrame:
    """Return the fraction of days each SKU was out of stock."""
    return ModelRegistry.at(spark, location)["kpi_sku_inventory"].select(
        "sku_id", "stockout_frequency"
    )
