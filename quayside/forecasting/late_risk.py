"""Predict the probability that a new order has no delivery by its promised date.

A logistic regression scores each order from its features. A per-supplier random intercept is then
added, estimated with one Newton step on the supplier's past orders under a zero-mean prior.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.forecasting.linear import clip, fit_score
from quayside.forecasting.order_features import ORDER_FEATURES, load_order_features
from quayside.models.lineage import ModelRegistry
from quayside.operators.joins import lookup_join
from quayside.period import HORIZON, ORDER_MODEL_CUTOFF
from quayside.sources.scratch import checkpoint
from quayside.sources.warehouse import Warehouse

# Bounds probabilities away from 0 and 1 when the training set contains only one class.
_MAX_LOG_ODDS = 8

# Precision (inverse variance) of the prior on supplier offsets.
_PRIOR_PRECISION = 2


def label_orders(order_features: DataFrame, shipments: DataFrame) -> DataFrame:
    """Keep orders with a valid promised date and set ``is_late`` if nothing was received by then."""
    first_receipts = shipments.groupBy("po_id").agg(
        F.min("received_date").alias("first_receipt")
    )
    return (
        order_features.filter("promised_days >= 0")
        .join(first_receipts, "po_id", "left")
        .withColumn("is_late", F.expr("(first_receipt <= promised_date) IS NOT TRUE"))
        .drop("first_receipt")
    )


def score_late_risk(labelled: DataFrame, cutoff: date, due_before: date) -> DataFrame:
    """Train on orders due before ``cutoff`` and score orders placed on or after it."""
    train_df = labelled.filter(F.col("promised_date") < cutoff)
    regression = LogisticRegression(regParam=0.01, tol=1e-4)
    base_log_odds = clip(
        fit_score(regression, train_df, ORDER_FEATURES, "is_late"), _MAX_LOG_ODDS
    )
    supplier_offsets = (
        train_df.withColumn("p", _probability(base_log_odds))
        .groupBy("supplier_id")
        .agg(
            F.expr(
                f"sum(int(is_late) - p) / (sum(p * (1 - p)) + {_PRIOR_PRECISION}) AS offset"
            )
        )
    )
    test_df = labelled.filter(
        (F.col("order_date") >= cutoff) & (F.col("promised_date") < due_before)
    )
    return lookup_join(test_df, supplier_offsets, "supplier_id").select(
        "po_id",
        "supplier_id",
        "is_late",
        _probability(base_log_odds + F.expr("coalesce(offset, 0)")).alias(
            "late_probability"
        ),
    )


def risk_metrics(scored: DataFrame) -> DataFrame:
    """Return one row with the Brier score and, if both classes are present, the ROC AUC."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="late_probability")
    auc = evaluator.evaluate(
        scored.selectExpr("late_probability", "double(is_late) AS label")
    )
    return scored.agg(
        F.count("*").alias("test_rows"),
        F.expr("avg(pow(int(is_late) - late_probability, 2)) AS brier_score"),
        F.when(F.min("is_late") != F.max("is_late"), auc).alias("area_under_roc"),
    )


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def late_order_risk(
    spark: SparkSession,
    location: str,
    cutoff: date = ORDER_MODEL_CUTOFF,
    due_before: date = HORIZON.end,
    into: Warehouse | None = None,
) -> DataFrame:
    """Write and return the late-delivery probability mart. Also write its evaluation metrics."""
    models = ModelRegistry.at(spark, location)
    into = into or Warehouse.scratch(spark)
    labelled = checkpoint(
        label_orders(load_order_features(models), models["stg_shipments"])
    )
    scored = into.mart("late_order_risk").replace(
        score_late_risk(labelled, cutoff, due_before)
    )
    into.mart("late_order_risk_metrics").replace(risk_metrics(scored))
    return scored
