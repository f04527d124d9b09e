"""Estimate the next delivery date for each open order, conditional on the time already elapsed.

An order is awaiting its first dispatch, in transit, or awaiting dispatch of the remaining balance.
Each stage has a survival curve (Kaplan and Meier, 1958) that includes ongoing waits as
right-censored observations; excluding them would bias every estimate early. Dispatch waits are
normalised by the order's predicted lead time, so fast and slow suppliers share a curve.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.forecasting.lead_time import LeadTimeModel, lead_time_examples
from quayside.forecasting.order_features import load_order_features
from quayside.models.facts import lines_with_receipts
from quayside.models.lineage import ModelRegistry
from quayside.operators.frames import create_small_df, union_all
from quayside.period import HORIZON
from quayside.sources.scratch import checkpoint
from quayside.sources.warehouse import Warehouse

STAGES = ("awaiting_dispatch", "in_transit", "awaiting_balance")

# Output date columns and the quantile of dispatch and transit time used for each. Summing the two
# quantiles makes the interval conservative: it covers somewhat more than 80% of deliveries.
QUANTILES = {"earliest_date": 0.1, "eta_date": 0.5, "latest_date": 0.9}

# A time step is one day in transit, or 1/20 of the lead time in other stages. The time grid starts
# with one point per step and then becomes log-spaced, so that it covers waits of any duration.
_STEPS_PER_LEAD_TIME = 20
_LINEAR_GRID_POINTS = 100
_STEPS_SQL = "greatest(days / step_days, 0)"
_GRID_POINT_SQL = f"""int(rint(if(
    {_STEPS_SQL} <= {_LINEAR_GRID_POINTS}, {_STEPS_SQL}, {_LINEAR_GRID_POINTS} * (1 + ln({_STEPS_SQL} / {_LINEAR_GRID_POINTS}))
)))"""


def estimate_arrivals(models: ModelRegistry, as_of: date) -> DataFrame:
    """Estimate arrival dates for each order outstanding at the start of ``as_of``.

    Later events are ignored, and the dates are conditional on a delivery occurring.
    ``arrival_probability`` is the fraction of comparable waits that eventually ended, which is low
    for the balance of a short shipment.
    """
    shipments = models["stg_shipments"].selectExpr(
        "shipment_id",
        "po_id",
        "least(ship_date, received_date) AS ship_date",
        f"if(received_date < DATE '{as_of}', received_date, NULL) AS received_date",
    )
    shipments = shipments.filter(F.col("ship_date") < as_of)
    placed_orders = load_order_features(models).filter(
        f"(order_date > DATE '{as_of}') IS NOT TRUE"
    )
    orders = checkpoint(
        placed_orders.join(_outstanding_orders(models, as_of), "po_id", "left")
    )
    lead_time_model = LeadTimeModel.fit(
        checkpoint(lead_time_examples(shipments, orders)), as_of
    )
    waits = checkpoint(
        _dispatch_waits(lead_time_model.predict(orders), shipments, as_of)
    )
    transit_times = shipments.selectExpr(
        "'in_transit' AS stage",
        "1D AS step_days",
        f"datediff(coalesce(received_date, DATE '{as_of}'), ship_date) AS days",
        "received_date IS NOT NULL AS has_ended",
    )
    estimates = _remaining_wait_estimates(
        waits.select(transit_times.columns).union(transit_times)
    )

    transit_days_sql = f"datediff(DATE '{as_of}', sent_on)"
    transit_exprs = {
        "stage": "'in_transit'",
        "step_days": "1D",
        "days": transit_days_sql,
    }
    ongoing_waits = waits.filter("NOT has_ended").withColumns(
        {
            name: F.expr(f"nvl2(sent_on, {value}, {name})")
            for name, value in transit_exprs.items()
        }
    )
    return (
        ongoing_waits.withColumn("point", F.expr(_GRID_POINT_SQL))
        .join(F.broadcast(estimates), ["stage", "point"])
        .selectExpr(
            "po_id",
            "supplier_id",
            "order_date",
            "promised_date",
            "outstanding_qty",
            f"datediff(DATE '{as_of}', order_date) AS waited_days",
            "stage",
            *[
                f"{_arrival_date_sql(as_of, i)} AS {name}"
                for i, name in enumerate(QUANTILES)
            ],
            "arrival_probability",
        )
    )


def _arrival_date_sql(as_of: date, quantile_index: int) -> str:
    """Return SQL for the arrival date at a quantile.

    The result is capped at ``date.max`` so that an extreme promised date cannot overflow it.
    """
    days_left_sql = (
        f"rint(steps_left[{quantile_index}] * step_days + transit[{quantile_index}])"
    )
    return f"DATE '{as_of}' + int(least({days_left_sql}, {(date.max - as_of).days}))"


def _outstanding_orders(models: ModelRegistry, as_of: date) -> DataFrame:
    """Return outstanding quantity per order with unfilled lines, unless closed or cancelled."""
    receipts = models["stg_shipment_lines"].filter(
        f"(received_date >= DATE '{as_of}') IS NOT TRUE"
    )
    return (
        lines_with_receipts(models["stg_purchase_order_lines"], receipts)
        .filter("received_qty < coalesce(ordered_qty, 1)")
        .groupBy("po_id")
        .agg(F.expr("sum(ordered_qty - received_qty) AS outstanding_qty"))
        .join(_closed_or_cancelled_orders(models, as_of), "po_id", "left_anti")
        .withColumn("is_awaited", F.lit(True))
    )


def _closed_or_cancelled_orders(models: ModelRegistry, as_of: date) -> DataFrame:
    """Return the orders that were closed or cancelled by ``as_of``.

    Status changes have no timestamp, so an order with a shipment or receipt on or after ``as_of``
    is treated as still open on that date.
    """
    closed = models["stg_purchase_orders"].filter(
        "status RLIKE '(?i)^ *(closed|cancelled) *$'"
    )
    later_shipments = models["stg_shipments"].filter(
        F.greatest("ship_date", "received_date") >= as_of
    )
    later_receipts = models["stg_shipment_lines"].filter(
        F.col("received_date") >= as_of
    )
    received_lines = models["stg_purchase_order_lines"].join(
        later_receipts.select("po_line_id").distinct(), "po_line_id"
    )
    active_po_ids = (
        later_shipments.select("po_id").union(received_lines.select("po_id")).distinct()
    )
    return closed.join(active_po_ids, "po_id", "left_anti")


def _dispatch_waits(orders: DataFrame, shipments: DataFrame, as_of: date) -> DataFrame:
    """Return one row per dispatch wait, starting from the order date and from each ship date.

    ``sent_on`` is the latest ship date, up to the current row, whose goods are still in transit.
    """
    dispatches = shipments.groupBy("po_id", "ship_date").agg(
        F.expr("any(received_date IS NULL) AS is_under_way")
    )
    po_window = Window.partitionBy("po_id").orderBy(F.asc_nulls_first("ship_date"))
    start_sql = (
        f"coalesce(ship_date, order_date, promised_date - planned_days, DATE '{as_of}')"
    )
    return (
        union_all([orders.select("po_id"), dispatches])
        .withColumn("next_dispatch", F.lead("ship_date").over(po_window))
        .withColumn(
            "sent_on", F.expr("max(if(is_under_way, ship_date, NULL))").over(po_window)
        )
        .join(orders, "po_id")
        .filter("next_dispatch IS NOT NULL OR is_awaited")
        .selectExpr(
            "*",
            "if(ship_date IS NULL, 'awaiting_dispatch', 'awaiting_balance') AS stage",
            f"greatest(predicted_days, 1) / {_STEPS_PER_LEAD_TIME} AS step_days",
            f"datediff(coalesce(next_dispatch, DATE '{as_of}'), {start_sql}) AS days",
            "next_dispatch IS NOT NULL AS has_ended",
        )
    )


def _remaining_wait_estimates(waits: DataFrame) -> DataFrame:
    """Estimate the remaining wait for every stage and grid point.

    The valid date range limits each stage to under 1,500 points, so collecting them is safe.
    """
    histogram = (
        waits.groupBy("stage", "has_ended", F.expr(_GRID_POINT_SQL)).count().collect()
    )
    point_count = max((point for _, _, point, _ in histogram), default=0) + 1
    counts = {stage: np.zeros((2, point_count)) for stage in STAGES}
    for stage, has_ended, point, count in histogram:
        counts[stage][int(has_ended), point] = count
    estimates = {stage: estimate_remaining_waits(*counts[stage]) for stage in STAGES}
    transit_days, _ = estimates["in_transit"][0]
    return create_small_df(
        waits.sparkSession,
        [
            (
                stage,
                point,
                steps_left,
                [0] * len(QUANTILES) if stage == "in_transit" else transit_days,
                probability,
            )
            for stage in STAGES
            for point, (steps_left, probability) in enumerate(estimates[stage])
        ],
        "stage string, point int, steps_left array<double>, transit array<double>, "
        "arrival_probability double",
    )


def estimate_remaining_waits(
    running: np.ndarray, ended: np.ndarray
) -> list[tuple[list[float], float | None]]:
    """Return, per grid point, the remaining-step quantiles and the probability that the wait ends.

    ``running`` and ``ended`` hold the censored and completed wait counts at each point. A wait
    longer than every completed one falls back to the quantiles for a newly started wait.
    """
    points = np.arange(len(ended))
    log_spaced_steps = _LINEAR_GRID_POINTS * np.exp(points / _LINEAR_GRID_POINTS - 1)
    steps = np.where(points <= _LINEAR_GRID_POINTS, points, log_spaced_steps)
    quantile_levels = np.array(list(QUANTILES.values()))
    at_risk = np.cumsum((running + ended)[::-1])[::-1] - running
    conditional_survival = 1 - ended / np.maximum(at_risk, 1)
    fallback_steps = (2 * quantile_levels * _STEPS_PER_LEAD_TIME).tolist()
    estimates = []
    for point in points:
        cdf = 1 - np.cumprod(conditional_survival[point:])
        probability = float(cdf[-1])
        end_steps = steps[point + np.searchsorted(cdf, quantile_levels * probability)]
        steps_left = (
            (end_steps - steps[point]).tolist() if probability else fallback_steps
        )
        fallback_steps = steps_left if point == 0 else fallback_steps
        estimates.append((steps_left, probability if ended.any() else None))
    return estimates


def open_order_eta(
    spark: SparkSession,
    location: str,
    as_of: date = HORIZON.end,
    into: Warehouse | None = None,
) -> DataFrame:
    """Publish the mart of ETAs and prediction intervals for outstanding orders."""
    estimates = estimate_arrivals(ModelRegistry.at(spark, location), as_of)
    into = into or Warehouse.scratch(spark)
    return into.mart("open_order_eta").replace(estimates)
