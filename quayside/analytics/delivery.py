"""Delivery performance: drill-downs, distributions and trends for on-time rate and lead time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.dates import daily_window, days_so_far
from quayside.functions.ratios import widen_to_decimal
from quayside.models.kpis import (
    DELIVERY_TERMS,
    LEAD_TIME,
    ON_TIME_RATE,
    totals,
    with_month,
)
from quayside.models.lineage import read_models
from quayside.operators.joins import lookup_join


def delivery_cube(shipments: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Aggregate delivery metrics overall and by every combination of tier, carrier and month.

    The cube expands its input eightfold, so shipments are pre-aggregated per supplier first.
    """
    dimensions = ("tier", "carrier", "month")
    by_month = with_month(shipments, "received_date")
    supplier_totals = totals(
        ["supplier_id", "carrier", "month"], (by_month, DELIVERY_TERMS)
    )
    cube = (
        lookup_join(
            supplier_totals, suppliers.select("supplier_id", "tier"), "supplier_id"
        )
        .cube(*dimensions)
        .agg(
            *[F.expr(f"grouping({name}) = 0 AS by_{name}") for name in dimensions],
            *[F.sum(name).alias(name) for name in DELIVERY_TERMS],
            F.count_distinct("supplier_id").alias("supplier_count"),
        )
    )
    return cube.select(
        *[f"by_{name}" for name in dimensions],
        *dimensions,
        "shipment_count",
        "supplier_count",
        ON_TIME_RATE.rounded(),
        LEAD_TIME.rounded(),
    )


def lead_time_stats(shipments: DataFrame) -> DataFrame:
    """Compute the exact mean, sample variance, median and p90 of lead time per supplier.

    Lead times are whole days, so even a high-volume supplier reduces to a small histogram.
    """
    histogram = (
        shipments.filter("supplier_id IS NOT NULL AND lead_time_days IS NOT NULL")
        .groupBy("supplier_id", F.col("lead_time_days").alias("days"))
        .agg(F.count("*").alias("shipments"))
    )
    supplier_window = Window.partitionBy("supplier_id")
    moments = (
        histogram.withColumn(
            "reached", F.sum("shipments").over(supplier_window.orderBy("days"))
        )
        .withColumn("n", F.sum("shipments").over(supplier_window))
        .groupBy("supplier_id", "n")
        .agg(
            F.expr(f"sum({widen_to_decimal('shipments')} * days) AS total"),
            F.expr(f"sum({widen_to_decimal('shipments')} * days * days) AS squares"),
            F.expr("min(days) FILTER (WHERE 2 * reached >= n) AS median_days"),
            F.expr("min(days) FILTER (WHERE 10 * reached >= 9 * n) AS p90_days"),
        )
    )
    return moments.selectExpr(
        "supplier_id",
        "n AS shipment_count",
        "double(total) / n AS mean_days",
        "try_divide(double(n * squares - total * total), double(n) * (n - 1)) AS variance_days",
        "median_days",
        "p90_days",
    )


def declining_otd_months(shipments: DataFrame) -> DataFrame:
    """Return supplier-months whose on-time rate fell month over month, with the streak length."""
    by_month = with_month(shipments, "received_date")
    monthly_rates = (
        totals(["supplier_id", "month"], (by_month, DELIVERY_TERMS))
        .filter("supplier_id IS NOT NULL AND month IS NOT NULL")
        .select("supplier_id", "month", "shipment_count", ON_TIME_RATE.rounded())
    )
    window = daily_window("supplier_id", "month")
    is_consecutive_month = F.lag("month").over(window) == F.add_months("month", -1)
    last_non_decline = F.expr(
        "max(if(otd_rate < previous_otd_rate, NULL, month))"
    ).over(days_so_far("supplier_id", "month"))
    return (
        monthly_rates.withColumn(
            "previous_otd_rate",
            F.when(is_consecutive_month, F.lag("otd_rate").over(window)),
        )
        .withColumn(
            "months_falling", F.months_between("month", last_non_decline).cast("int")
        )
        .filter("months_falling > 0")
    )


def lead_time_percentiles(shipments: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p90 and p99 lead times per carrier and month with mergeable sketches."""
    percentiles = F.percentile_approx(
        "lead_time_days", [0.5, 0.9, 0.99], round(1 / rank_error)
    )
    return (
        with_month(shipments.filter("lead_time_days IS NOT NULL"), "received_date")
        .groupBy("carrier", "month")
        .agg(
            F.count("*").alias("shipment_count"),
            percentiles[0].alias("p50_days"),
            percentiles[1].alias("p90_days"),
            percentiles[2].alias("p99_days"),
        )
    )


def delivery_drilldown(spark: SparkSession, location: str) -> DataFrame:
    """Return on-time rate and lead time for every dashboard drill-down level."""
    return delivery_cube(
        *read_models(spark, location, "fct_shipments", "stg_suppliers")
    )


def supplier_lead_time_variance(spark: SparkSession, location: str) -> DataFrame:
    """Return lead time variance and summary statistics per supplier."""
    return lead_time_stats(*read_models(spark, location, "fct_shipments"))


def slipping_suppliers(spark: SparkSession, location: str) -> DataFrame:
    """Return months where a supplier's on-time rate fell, with a count of consecutive declines."""
    return declining_otd_months(*read_models(spark, location, "fct_shipments"))


def approx_lead_time_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Return approximate p50, p90 and p99 lead times per carrier and month."""
    return lead_time_percentiles(*read_models(spark, location, "fct_shipments"))
