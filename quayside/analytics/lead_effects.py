"""Decompose lead time into supplier and carrier effects.

The model is a ridge regression: lead time = overall mean + supplier effect + carrier effect, with
an L2 penalty on the effects. Shipment count and total lead time per (supplier, carrier) pair are
sufficient statistics, so the model is fitted on those aggregates.

A supplier's effect is determined by its carriers' effects, which leaves one equation per carrier.
This system is solved by the conjugate gradient method, with every vector stored in a DataFrame.
Convergence takes at most about one iteration per carrier, and far fewer when many carriers serve
the same suppliers.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.models.lineage import read_models
from quayside.operators.joins import lookup_join
from quayside.sources.files import StoragePath
from quayside.sources.scratch import materialize, session_folder

# The L2 penalty keeps all eigenvalues >= 1, so the residual norm bounds the error in each effect.
_CONVERGENCE_TOLERANCE_DAYS = 1e-8


def lead_time_effects(shipments: DataFrame) -> DataFrame:
    """Estimate supplier lead times adjusted for carrier effects, and vice versa."""
    pair_stats = (
        shipments.filter("supplier_id IS NOT NULL AND carrier IS NOT NULL")
        .groupBy("supplier_id", "carrier")
        .agg(
            F.count("lead_time_days").alias("n"), F.sum("lead_time_days").alias("days")
        )
        .filter("n > 0")
    )
    suppliers = pair_stats.groupBy("supplier_id").agg(
        F.sum("n").alias("supplier_n"), F.sum("days").alias("supplier_days")
    )
    scratch_dir = session_folder(shipments.sparkSession)
    pair_stats = materialize(
        lookup_join(pair_stats, suppliers, "supplier_id"), scratch_dir / "cells"
    )
    global_mean = pair_stats.selectExpr("coalesce(sum(days) / sum(n), 0)").first()[0]
    pair_stats = pair_stats.withColumns(
        {
            "excess": F.col("days") - F.col("n") * global_mean,
            "supplier_excess": F.col("supplier_days")
            - F.col("supplier_n") * global_mean,
        }
    )

    carriers = _solve_carrier_effects(pair_stats, scratch_dir)
    suppliers = (
        lookup_join(pair_stats, carriers, "carrier")
        .groupBy("supplier_id")
        .agg(F.sum("n"), F.expr("sum(excess - n * effect) / (sum(n) + 1)"))
    )
    effects = suppliers.selectExpr("'supplier'", "*").union(
        carriers.selectExpr("'carrier'", "*")
    )
    effects = effects.toDF(
        "factor", "factor_value", "shipment_count", "adjusted_lead_days"
    )
    return effects.withColumn(
        "adjusted_lead_days", F.col("adjusted_lead_days") + global_mean
    )


def _solve_carrier_effects(
    pair_stats: DataFrame, scratch_dir: StoragePath
) -> DataFrame:
    """Solve for the carrier effects, returning ``carrier``, ``shipment_count`` and ``effect``.

    Uses the Chronopoulos and Gear (1989) conjugate gradient variant, so each iteration needs one
    pass over ``pair_stats`` and one global aggregation.
    """
    state = pair_stats.groupBy("carrier").agg(
        F.sum("n").alias("shipment_count"),
        F.expr("1 + sum(n * (1 - n / (supplier_n + 1))) AS diagonal"),
        F.expr("sum(excess - n * supplier_excess / (supplier_n + 1)) AS residual"),
        *[
            F.lit(0.0).alias(name)
            for name in ("effect", "direction", "direction_response")
        ],
    )
    previous_rho, alpha = math.inf, 1.0
    for iteration in count():
        state = state.withColumn("correction", F.expr("residual / diagonal"))
        state = materialize(
            _with_matrix_vector_product(state, pair_stats),
            scratch_dir / f"step_{iteration}",
        )
        rho, curvature, residual_norm_sq = state.selectExpr(
            "sum(residual * correction)",
            "sum(response * correction)",
            "sum(residual * residual)",
        ).first()
        if (residual_norm_sq or 0) <= _CONVERGENCE_TOLERANCE_DAYS**2:
            return state.select("carrier", "shipment_count", "effect")
        beta = rho / previous_rho
        previous_rho = rho
        alpha = rho / (curvature - beta * rho / alpha)
        direction = F.col("correction") + F.col("direction") * beta
        direction_response = F.col("response") + F.col("direction_response") * beta
        state = state.withColumns(
            {
                "direction": direction,
                "direction_response": direction_response,
                "effect": F.col("effect") + direction * alpha,
                "residual": F.col("residual") - direction_response * alpha,
            }
        )


def _with_matrix_vector_product(state: DataFrame, pair_stats: DataFrame) -> DataFrame:
    """Add ``response``, the product of the system matrix and the ``correction`` vector."""
    supplier_shifts = (
        lookup_join(
            pair_stats, state.select("carrier", "correction"), "carrier", "inner"
        )
        .groupBy("supplier_id")
        .agg(F.expr("sum(n * correction / (supplier_n + 1)) AS shift"))
    )
    coupling_terms = (
        lookup_join(pair_stats, supplier_shifts, "supplier_id", "inner")
        .groupBy("carrier")
        .agg(F.expr("sum(n * shift) AS absorbed"))
    )
    product = F.expr("(shipment_count + 1) * correction - absorbed")
    return (
        state.join(coupling_terms, "carrier")
        .withColumn("response", product)
        .drop("absorbed")
    )


def supplier_carrier_lead_effects(spark: SparkSession, location: str) -> DataFrame:
    """Return lead time per supplier and per carrier, each adjusted for the other."""
    return lead_time_effects(*read_models(spark, location, "fct_shipments"))
