"""Unsupervised anomaly scoring for every SKU-day.

Each SKU-day has four signals: demand, stock level, receipts, and any stock change not explained by
demand or receipts. Each signal is first standardised against the SKU's own history. Empirical tail
probabilities are then estimated across all SKUs, so no signal is assumed to be normally distributed.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.models.lineage import ModelRegistry
from quayside.operators.sizing import with_join_hint
from quayside.quality.reconciliation import with_expected_stock
from quayside.sources.scratch import materialize, session_folder
from quayside.sources.warehouse import Warehouse

SIGNALS = ("demand", "stock_level", "receipt", "unexplained_change")

# Z-scores are binned on ln(1 + |z|), so a small number of bins covers any magnitude.
_BINS_PER_LOG_UNIT = 100

# Standard deviation of Poisson noise after a square-root transform.
_COUNTING_NOISE = 0.5


def deviations(snapshots: DataFrame, shipment_lines: DataFrame) -> DataFrame:
    """Add ``<signal>_z`` to each snapshot: the signal's z-score against the SKU's history.

    A square-root transform stabilises the variance across large and small quantities.
    Scale is estimated from the mean absolute deviation to limit the effect of a single outlier.
    """

    def signed_sqrt(quantity: str) -> Column:
        return F.expr(f"sign({quantity}) * sqrt(abs(double({quantity})))")

    sku_window = Window.partitionBy("sku_id")
    sku_days = with_expected_stock(snapshots, shipment_lines).drop(
        "previous_on_hand", "expected_qty"
    )
    residuals = (
        sku_days.withColumns(
            {
                "demand": signed_sqrt("daily_demand_qty"),
                "stock_level": signed_sqrt("on_hand_qty"),
                "receipt": signed_sqrt("nullif(received_qty, 0)"),
                "unexplained_change": signed_sqrt("unexplained_qty"),
            }
        )
        .withColumn("demand", _centred("demand", F.trunc("snapshot_date", "month")))
        .withColumn("demand", _centred("demand", F.weekday("snapshot_date")))
        .withColumns({name: _centred(name) for name in ("stock_level", "receipt")})
    )

    def z_score(signal: str) -> Column:
        scale = F.avg(F.abs(signal)).over(sku_window) * math.sqrt(math.pi / 2)
        return (F.col(signal) / F.greatest(scale, F.lit(_COUNTING_NOISE))).alias(
            f"{signal}_z"
        )

    return residuals.select(*sku_days.columns, *map(z_score, SIGNALS))


def _centred(signal: str, *partition_cols: Column) -> Column:
    return F.col(signal) - F.avg(signal).over(
        Window.partitionBy("sku_id", *partition_cols)
    )


def score_anomalies(
    z_scores: DataFrame, max_tail_prob: float = 0.005, min_z: float = 4
) -> DataFrame:
    """Add ``anomaly_score``, ``main_signal`` and ``is_anomaly`` to the output of ``deviations``.

    The score is -log10 of the rarest signal's tail probability, so 3 means one SKU-day in 1,000.
    A row is flagged only if a signal has both a tail probability of at most ``max_tail_prob`` and
    an absolute z-score of at least ``min_z``, so data without large deviations has no anomalies.
    """
    bins = z_scores.selectExpr(
        f"posexplode(array({', '.join(map(_bin_sql, SIGNALS))}))"
    ).dropna()
    histogram = bins.groupBy(bins.columns).count().collect()
    counts = np.zeros(
        (len(SIGNALS), max((bin_idx for _, bin_idx, _ in histogram), default=0) + 1)
    )
    for signal_idx, bin_idx, count in histogram:
        counts[signal_idx, bin_idx] = count
    tail_counts = np.maximum(np.cumsum(counts[:, ::-1], axis=1)[:, ::-1], 1)
    rarity_by_bin = np.log10(tail_counts[:, :1] / tail_counts)

    rarity_cols = {
        f"{signal}_rarity": F.expr(
            f"get(array({'D, '.join(map(str, lookup))}D), {_bin_sql(signal)})"
        )
        for signal, lookup in zip(SIGNALS, rarity_by_bin.tolist(), strict=True)
    }
    main_signal_cases = " ".join(
        f"WHEN {signal}_rarity THEN '{signal}'" for signal in SIGNALS
    )
    anomaly_condition = " OR ".join(
        f"{signal}_rarity >= {-math.log10(max_tail_prob)} AND abs({signal}_z) >= {min_z}"
        for signal in SIGNALS
    )
    return z_scores.withColumns(rarity_cols).selectExpr(
        *z_scores.columns,
        f"greatest(0D, {', '.join(rarity_cols)}) AS anomaly_score",
        f"CASE anomaly_score {main_signal_cases} END AS main_signal",
        f"({anomaly_condition}) IS TRUE AS is_anomaly",
    )


def _bin_sql(signal: str) -> str:
    return f"int(log1p(abs({signal}_z)) * {_BINS_PER_LOG_UNIT})"


def inventory_anomaly_model(
    spark: SparkSession, location: str, into: Warehouse | None = None
) -> DataFrame:
    """Return all scored SKU-days and write the anomalous ones to a mart."""
    models = ModelRegistry.at(spark, location)
    into = into or Warehouse.scratch(spark)
    z_scores = deviations(
        models["stg_inventory_snapshots"], models["stg_shipment_lines"]
    )
    # Join while rows are still partitioned by SKU. Collecting the attributes into a list prevents
    # join fan-out from double-counting SKU-days.
    sku_attributes = F.collect_list(F.struct("category", "abc_class")).alias("labels")
    skus = with_join_hint(models["stg_skus"].groupBy("sku_id").agg(sku_attributes))
    sku_days = materialize(
        z_scores.join(skus, "sku_id", "left"), session_folder(spark) / "deviations"
    )
    scored = (
        score_anomalies(sku_days).selectExpr("*", "inline_outer(labels)").drop("labels")
    )
    into.mart("inventory_anomalies").replace(scored.filter("is_anomaly"))
    return scored
