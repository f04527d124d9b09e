"""Predict a shipment's lead time at order placement.

The target is the log ratio of actual to planned lead time (``pace`` in field and column names). A
ridge regression predicts it from the order features, and the supplier's median residual is added.
That residual is shrunk towards 0 for suppliers with few shipments, and is 0 for unseen suppliers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.forecasting.linear import clip, fit_score, mean_absolute_errors
from quayside.forecasting.order_features import ORDER_FEATURES, load_order_features
from quayside.models.lineage import ModelRegistry
from quayside.operators.frames import union_all
from quayside.operators.joins import lookup_join
from quayside.period import BACKTEST_MONTHS, ORDER_MODEL_CUTOFF
from quayside.session import run_concurrently
from quayside.sources.scratch import checkpoint
from quayside.sources.warehouse import Warehouse

# Log ratios beyond this (about 7x faster or slower than planned) are clipped as likely date errors.
_MAX_LOG_RATIO = 2

# Shipment count at which a supplier's median residual is shrunk by half.
_SHRINKAGE_PRIOR_SHIPMENTS = 3

_LOG_RATIO_SQL = f"greatest(-{_MAX_LOG_RATIO}, least({_MAX_LOG_RATIO}, log1p(actual_days) - log1p(planned_days)))"


@dataclass(frozen=True)
class LeadTimeModel:
    typical_pace: Column
    supplier_paces: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, cutoff: date) -> LeadTimeModel:
        """Fit the model on shipments received before ``cutoff``."""
        train_df = examples.filter(F.col("received_date") < cutoff)
        regression = LinearRegression(regParam=0.01, solver="normal")
        base_score = fit_score(regression, train_df, ORDER_FEATURES, _LOG_RATIO_SQL)
        # Rounding to 0.01 keeps cardinality low, so the exact median needs little memory.
        residual = F.median(F.rint((F.expr(_LOG_RATIO_SQL) - base_score) * 100)) / 100
        weight = F.expr(f"count(*) / (count(*) + {_SHRINKAGE_PRIOR_SHIPMENTS})")
        return cls(
            base_score,
            train_df.groupBy("supplier_id").agg((residual * weight).alias("own_pace")),
        )

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``predicted_days`` to a DataFrame that has the order feature columns."""
        log_ratio = clip(
            self.typical_pace + F.expr("coalesce(own_pace, 0)"), _MAX_LOG_RATIO
        )
        predicted_days = F.greatest(
            F.lit(0.0), F.expm1(F.log1p("planned_days") + log_ratio)
        )
        with_supplier = lookup_join(orders, self.supplier_paces, "supplier_id")
        return with_supplier.withColumn("predicted_days", predicted_days).drop(
            "own_pace"
        )


def lead_time_examples(shipments: DataFrame, order_features: DataFrame) -> DataFrame:
    """Return received shipments of orders with a promised date, labelled with ``actual_days``."""
    return (
        lookup_join(
            shipments.select("shipment_id", "po_id", "received_date"),
            order_features,
            "po_id",
        )
        .withColumn("actual_days", F.datediff("received_date", "order_date"))
        .filter("promised_date IS NOT NULL AND actual_days >= 0")
    )


def forecast_lead_times(
    examples: DataFrame, cutoff: date, months: int | None = None
) -> DataFrame:
    """Train on shipments received before ``cutoff`` and predict for orders placed on or after it."""
    test_df = examples.filter(F.col("order_date") >= cutoff)
    if months:
        test_df = test_df.filter(
            F.col("order_date") < F.add_months(F.lit(cutoff), months)
        )
    return (
        LeadTimeModel.fit(examples, cutoff)
        .predict(test_df)
        .select(
            "shipment_id",
            "supplier_id",
            "promised_days",
            "actual_days",
            "predicted_days",
        )
    )


def _error_metrics() -> list[Column]:
    return mean_absolute_errors(
        "actual_days", baseline="promised_days", predicted="predicted_days"
    )


def _checkpoint_examples(models: ModelRegistry) -> DataFrame:
    return checkpoint(
        lead_time_examples(models["stg_shipments"], load_order_features(models))
    )


def lead_time_forecast(
    spark: SparkSession,
    location: str,
    cutoff: date = ORDER_MODEL_CUTOFF,
    into: Warehouse | None = None,
) -> DataFrame:
    """Write and return the lead time forecast mart. Also write model and promised-date MAE."""
    models = ModelRegistry.at(spark, location)
    into = into or Warehouse.scratch(spark)
    predictions = into.mart("lead_time_forecast").replace(
        forecast_lead_times(_checkpoint_examples(models), cutoff)
    )
    into.mart("lead_time_forecast_metrics").replace(predictions.agg(*_error_metrics()))
    return predictions


def lead_time_backtest(
    spark: SparkSession,
    location: str,
    months: Sequence[date] = BACKTEST_MONTHS,
    into: Warehouse | None = None,
) -> DataFrame:
    """Run a monthly walk-forward backtest of the model against the promised-date baseline."""
    models = ModelRegistry.at(spark, location)
    into = into or Warehouse.scratch(spark)
    examples = _checkpoint_examples(models)

    def forecast_month(month: date) -> DataFrame:
        return forecast_lead_times(examples, month, months=1).withColumn(
            "month", F.lit(month)
        )

    predictions = into.mart("lead_time_backtest_predictions").replace(
        union_all(
            run_concurrently(
                spark, [partial(forecast_month, month) for month in months]
            )
        )
    )
    train_counts = ", ".join(
        f"DATE '{day}', count_if(received_date < DATE '{day}')" for day in months
    )
    metrics = (
        examples.selectExpr(
            f"stack({len(months)}, {train_counts}) AS (month, train_rows)"
        )
        .join(predictions.groupBy("month").agg(*_error_metrics()), "month", "left")
        .selectExpr(
            "month",
            "train_rows",
            "coalesce(test_rows, 0) AS test_rows",
            "if(train_rows > 0, baseline_mae, NULL) AS baseline_mae",
            "if(train_rows > 0, model_mae, NULL) AS model_mae",
        )
    )
    return into.mart("lead_time_backtest").replace(metrics)
