"""Daily demand forecasting per SKU.

Demand is modelled as a per-SKU level times a calendar factor for weekly and annual seasonality. A
single SKU's history is too noisy to estimate that factor, so it is fitted on all SKUs pooled. The
level is then an exponentially weighted average of the SKU's deseasonalised demand.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.forecasting.linear import fit_score, mean_absolute_errors
from quayside.models.lineage import ModelRegistry
from quayside.period import DEMAND_MODEL_CUTOFF
from quayside.sources.scratch import checkpoint
from quayside.sources.warehouse import Warehouse

_YEAR_ANGLE = "2 * pi() * unix_date(day) / 365.25D"
_CALENDAR_FEATURES = (
    f"sin({_YEAR_ANGLE})",
    f"cos({_YEAR_ANGLE})",
    *[f"pmod(unix_date(day), 7) = {weekday}" for weekday in range(7)],
)

# SKUs with mean daily demand well above this get roughly equal weight in the calendar factor.
_FULL_WEIGHT_QTY = 10

_LEVEL_HALF_LIFE_DAYS = 56


def forecast_demand(snapshots: DataFrame, cutoff: date, days: int = 28) -> DataFrame:
    """Train on data before ``cutoff`` and forecast ``days`` days, with mean baseline and actuals."""
    demand = snapshots.selectExpr(
        "sku_id", "snapshot_date AS day", "daily_demand_qty AS qty"
    )
    history = demand.filter(f"day < DATE '{cutoff}' AND qty IS NOT NULL")
    calendar_factor = _fit_calendar_factor(history)
    half_lives = f"least(datediff(DATE '{cutoff}', day) / {_LEVEL_HALF_LIFE_DAYS}, 50)"
    levels = (
        history.withColumns(
            {"factor": calendar_factor, "weight": F.expr(f"pow(0.5, {half_lives})")}
        )
        .groupBy("sku_id")
        .agg(
            F.avg("qty").alias("baseline_qty"),
            F.expr("sum(weight * greatest(qty, 0)) / sum(weight * factor) AS level"),
        )
    )
    actuals = demand.filter(f"datediff(day, DATE '{cutoff}') BETWEEN 0 AND {days - 1}")
    return (
        levels.selectExpr("*", f"explode(sequence(0, {days - 1})) AS days_ahead")
        .withColumn("day", F.date_add(F.lit(cutoff), "days_ahead"))
        .join(actuals, ["sku_id", "day"], "left")
        .select(
            "sku_id",
            F.col("day").alias("forecast_date"),
            "baseline_qty",
            F.col("qty").alias("actual_qty"),
            (F.col("level") * calendar_factor).alias("forecast_qty"),
        )
    )


def _fit_calendar_factor(history: DataFrame) -> Column:
    """Regress daily demand, normalised by SKU means, on weekday and annual seasonality features."""
    daily_totals = (
        history.withColumn("qty", F.expr("greatest(qty, 0)"))
        .withColumn("usual", F.avg("qty").over(Window.partitionBy("sku_id")))
        .filter("usual > 0")
        .groupBy("day")
        .agg(
            F.expr(f"sum(qty / (usual + {_FULL_WEIGHT_QTY})) AS sold"),
            F.expr(f"sum(usual / (usual + {_FULL_WEIGHT_QTY})) AS expected"),
        )
    )
    # Without standardisation, the penalty suppresses seasonality until there is enough history.
    regression = LinearRegression(
        weightCol="expected", regParam=0.001, standardization=False, solver="normal"
    )
    label = "ln(greatest(sold / expected, 0.02))"
    return F.exp(
        fit_score(regression, checkpoint(daily_totals), _CALENDAR_FEATURES, label)
    )


def demand_forecast(
    spark: SparkSession,
    location: str,
    cutoff: date = DEMAND_MODEL_CUTOFF,
    into: Warehouse | None = None,
) -> DataFrame:
    """Write and return the four-week forecast mart. Also write model and mean-baseline MAE."""
    models = ModelRegistry.at(spark, location)
    into = into or Warehouse.scratch(spark)
    forecast = into.mart("demand_forecast").replace(
        forecast_demand(models["stg_inventory_snapshots"], cutoff)
    )
    metrics = mean_absolute_errors(
        "actual_qty", baseline="baseline_qty", predicted="forecast_qty"
    )
    into.mart("demand_forecast_metrics").replace(forecast.agg(*metrics))
    return forecast
