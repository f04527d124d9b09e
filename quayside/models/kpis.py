"""Supplier and inventory KPIs.

Each supplier measure is a ratio of two totals. Fact tables contribute additive *terms* to those
totals. All terms are summed in a single aggregation, at any grain, before the ratios are computed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.ratios import (
    precise_ratio,
    rounded_ratio,
    rounded_sum,
    widen_to_decimal,
)
from quayside.models.facts import days_of_supply
from quayside.operators.frames import union_all
from quayside.operators.running import RangePartitionedRows
from quayside.operators.sizing import with_join_hint

DAYS_PER_YEAR = 365


class Measure(NamedTuple):
    """A ratio metric, defined as ``per * sum(numerator) / sum(denominator)``."""

    name: str
    numerator: str
    denominator: str
    places: int
    per: int = 1

    def rounded(self) -> Column:
        numerator = f"{widen_to_decimal(self.numerator)} * {self.per}"
        return rounded_ratio(numerator, self.denominator, self.places).alias(self.name)


ON_TIME_RATE = Measure("otd_rate", "on_time_count", "shipment_count", 4)
LEAD_TIME = Measure("avg_lead_time_days", "lead_days", "timed_count", 1)
FILL_RATE = Measure("fill_rate", "received_qty", "ordered_qty", 4)
CYCLE_TIME = Measure("avg_po_cycle_time_days", "cycle_days", "closed_count", 1)
DEFECT_PPM = Measure("defect_ppm", "defect_qty", "inspected_qty", 1, per=1_000_000)

# Shipments with missing dates count as late but are excluded from the average lead time.
DELIVERY_TERMS = {
    "shipment_count": "1",
    "on_time_count": "if(is_on_time, 1, 0)",
    "lead_days": "lead_time_days",
    "timed_count": "int(lead_time_days IS NOT NULL)",
}
FILL_TERMS = {"received_qty": "received_qty", "ordered_qty": "ordered_qty"}
CYCLE_TERMS = {
    "cycle_days": "cycle_time_days",
    "closed_count": "int(cycle_time_days IS NOT NULL)",
}
QUALITY_TERMS = {"defect_qty": "defect_qty", "inspected_qty": "inspected_qty"}


@dataclass(frozen=True)
class ScoreWeights:
    """Weights of the supplier score components, and the defect rate at which quality scores 0."""

    on_time: int = 35
    fill: int = 25
    quality: int = 20
    speed: int = 20
    worst_defect_ppm: int = 25_000


def totals(by: Sequence[str], *facts: tuple[DataFrame, dict[str, str]]) -> DataFrame:
    """Sum the terms of several fact tables per group. Totals with no contributing rows are null."""
    unioned = union_all(
        fact.selectExpr(
            *by, *[f"bigint({term}) AS {name}" for name, term in terms.items()]
        )
        for fact, terms in facts
    )
    sums = [F.expr(f"sum({name}) AS {name}") for _, terms in facts for name in terms]
    return unioned.groupBy(*by).agg(*sums)


def with_month(fact: DataFrame, day: str) -> DataFrame:
    """Add ``month`` by truncating the ``day`` column to the first of the month."""
    return fact.selectExpr("*", f"trunc({day}, 'month') AS month")


def supplier_scorecard(
    suppliers: DataFrame,
    shipments: DataFrame,
    order_progress: DataFrame,
    inspections: DataFrame,
    weights: ScoreWeights = ScoreWeights(),
) -> DataFrame:
    """Compute all measures and a composite score (nominally 0 to 100) for each supplier.

    Suppliers with no activity are included.
    """
    supplier_totals = totals(
        ["supplier_id"],
        (shipments, DELIVERY_TERMS),
        (order_progress, FILL_TERMS | CYCLE_TERMS),
        (inspections, QUALITY_TERMS),
    )
    measures = (ON_TIME_RATE, LEAD_TIME, FILL_RATE, CYCLE_TIME, DEFECT_PPM)
    return suppliers.join(supplier_totals, "supplier_id", "left").select(
        "supplier_id",
        "supplier_name",
        "tier",
        "country",
        "promised_lead_time_days",
        "shipment_count",
        *[measure.rounded() for measure in measures],
        _composite_score(weights).alias("composite_score"),
    )


def _composite_score(weights: ScoreWeights) -> Column:
    """Compute the weighted supplier score, treating null measures as 0.

    The score is not clamped, so data quality issues stay visible.
    """

    def weighted_ratio(weight: int, numerator: str, denominator: str) -> str:
        return f"coalesce({precise_ratio(f'{widen_to_decimal(numerator)} * {weight}', denominator)}, 0)"

    defect_weight = Fraction(weights.quality * DEFECT_PPM.per, weights.worst_defect_ppm)
    defect_penalty = weighted_ratio(
        defect_weight.numerator,
        "defect_qty",
        f"{widen_to_decimal('inspected_qty')} * {defect_weight.denominator}",
    )
    lead_time_penalty = weighted_ratio(
        weights.speed,
        "lead_days",
        f"{widen_to_decimal('timed_count')} * promised_lead_time_days",
    )
    return rounded_sum(
        [
            weighted_ratio(weights.on_time, "on_time_count", "shipment_count"),
            weighted_ratio(weights.fill, "received_qty", "ordered_qty"),
            f"greatest(0, {weights.quality} - {defect_penalty})",
            f"if(promised_lead_time_days != 0, greatest(0, {weights.speed} - {lead_time_penalty}), 0)",
        ],
        places=1,
    )


def supplier_months(
    shipments: DataFrame, order_lines: DataFrame, inspections: DataFrame
) -> DataFrame:
    """Compute delivery, fill rate and quality measures per supplier and month.

    Each order line is attributed in full to the month of its first receipt. Activity with a null
    supplier or date produces a row with a null key and null measures, which the model tests flag.
    """
    monthly_totals = totals(
        ["supplier_id", "month"],
        (with_month(shipments, "received_date"), DELIVERY_TERMS),
        (
            with_month(
                order_lines.filter("received_date IS NOT NULL"), "received_date"
            ),
            FILL_TERMS,
        ),
        (with_month(inspections, "inspection_date"), QUALITY_TERMS),
    )
    key_expr = "concat(supplier_id, '|', string(month))"
    terms = DELIVERY_TERMS | FILL_TERMS | QUALITY_TERMS
    keyed_totals = monthly_totals.selectExpr(
        f"{key_expr} AS supplier_month_key",
        "supplier_id",
        "month",
        *[
            f"if(supplier_id IS NULL OR month IS NULL, NULL, {name}) AS {name}"
            for name in terms
        ],
    )
    return keyed_totals.select(
        "supplier_month_key",
        "supplier_id",
        "month",
        "shipment_count",
        *[
            measure.rounded()
            for measure in (ON_TIME_RATE, LEAD_TIME, FILL_RATE, DEFECT_PPM)
        ],
    )


def sku_inventory(snapshots: DataFrame, skus: DataFrame) -> DataFrame:
    """Compute inventory turns, days of supply and stockout frequency for each SKU with snapshots.

    Turns are annualised unit demand divided by average units on hand. Stockouts use the source's
    ``in_stockout`` flag.
    """
    sku_stats = snapshots.groupBy("sku_id").agg(
        F.count("*").alias("snapshot_days"),
        F.sum("on_hand_qty").alias("total_on_hand"),
        F.count("on_hand_qty").alias("counted_days"),
        F.sum("daily_demand_qty").alias("total_demand"),
        F.count("daily_demand_qty").alias("demand_days"),
        F.count_if("in_stockout").alias("stockout_days"),
        F.max_by("on_hand_qty", "snapshot_date").alias("current_on_hand"),
    )
    turns = rounded_ratio(
        f"{widen_to_decimal('total_demand')} * {DAYS_PER_YEAR} * counted_days",
        f"{widen_to_decimal('total_on_hand')} * snapshot_days",
        2,
    )
    return sku_stats.join(
        with_join_hint(skus.select("sku_id", "abc_class")), "sku_id", "left"
    ).select(
        "sku_id",
        "abc_class",
        "snapshot_days",
        rounded_ratio("total_on_hand", "counted_days", 1).alias("avg_on_hand"),
        "total_demand",
        "current_on_hand",
        days_of_supply("current_on_hand"),
        rounded_ratio("stockout_days", "snapshot_days", 4).alias("stockout_frequency"),
        turns.alias("inventory_turns"),
    )


def rank_suppliers(scorecard: DataFrame, within_tier: bool = False) -> DataFrame:
    """Rank suppliers by descending score, breaking ties by supplier ID.

    Adds ``position``, plus ``tier_position`` if ``within_tier`` is True.
    """
    ranked = RangePartitionedRows.of(
        scorecard, F.desc("composite_score"), "supplier_id"
    )
    ranked = ranked.with_sums({"position": "1"})
    if within_tier:
        ranked = ranked.with_sums({"tier_position": "1"}, by=["tier"])
    return ranked.rows
