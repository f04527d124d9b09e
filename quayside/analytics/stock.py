"""Inventory and demand analytics: receipts, roll-forward, rolling KPIs, ABC classes, outliers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.dates import daily_window, days_so_far, trailing_sum
from quayside.functions.ratios import widen_to_decimal
from quayside.models.kpis import DAYS_PER_YEAR
from quayside.models.lineage import ModelRegistry, read_models
from quayside.operators.frames import union_all
from quayside.operators.running import RangePartitionedRows
from quayside.operators.sizing import repartition_by_size
from quayside.period import HORIZON, Horizon
from quayside.sources.warehouse import Warehouse

# Cutoffs for classes A and B, as cumulative percentages of SKUs ranked by descending demand.
CLASS_A_PERCENT = 20
CLASS_B_PERCENT = 50


def lots_during(models: ModelRegistry, horizon: Horizon) -> DataFrame:
    """Return the shipment lines received within the horizon."""
    return models.during(horizon, "stg_shipment_lines", "received_date")


def snapshots_during(models: ModelRegistry, horizon: Horizon) -> DataFrame:
    return models.during(horizon, "stg_inventory_snapshots", "snapshot_date")


def receipts_per_day(shipment_lines: DataFrame) -> DataFrame:
    """Aggregate received quantity and shipment line count by SKU and day."""
    return (
        shipment_lines.filter("sku_id IS NOT NULL AND received_date IS NOT NULL")
        .groupBy("sku_id", "received_date")
        .agg(
            F.sum("received_qty").alias("received_qty"),
            F.count("received_qty").alias("line_count"),
        )
        .filter("line_count > 0")
    )


def stock_days(snapshots: DataFrame, shipment_lines: DataFrame) -> DataFrame:
    """Return one row per SKU and day that has a snapshot or a receipt."""
    daily_snapshots = snapshots.selectExpr(
        "sku_id", "snapshot_date AS stock_date", "on_hand_qty", "daily_demand_qty"
    )
    receipts = receipts_per_day(shipment_lines).selectExpr(
        "sku_id", "received_date AS stock_date", "received_qty"
    )
    # When a day has both, merge the receipt into the snapshot row. Unlike a join on SKU and day,
    # this reuses the shuffle and sort that the downstream windows already require.
    same_day_window = daily_window("sku_id", "stock_date").rangeBetween(0, 0)
    return (
        repartition_by_size(union_all([daily_snapshots, receipts]), "sku_id")
        .select(
            *daily_snapshots.columns,
            F.expr("received_qty IS NULL AS has_snapshot"),
            F.expr("sum(coalesce(received_qty, 0))")
            .over(same_day_window)
            .alias("received_qty"),
            F.count("*").over(same_day_window).alias("rows_that_day"),
        )
        .filter("has_snapshot OR rows_that_day = 1")
        .drop("rows_that_day")
    )


def latest_stock(snapshots: DataFrame) -> DataFrame:
    """Return each SKU's latest snapshot with a non-null quantity, plus all-time demand totals."""
    count_date_sql = "if(on_hand_qty IS NULL, NULL, snapshot_date)"
    return (
        snapshots.groupBy("sku_id")
        .agg(
            F.expr(f"max({count_date_sql}) AS snapshot_date"),
            F.expr(f"max_by(on_hand_qty, {count_date_sql}) AS on_hand_qty"),
            F.sum("daily_demand_qty").alias("total_demand"),
            F.count("daily_demand_qty").alias("demand_days"),
        )
        .filter("snapshot_date IS NOT NULL")
    )


def roll_forward_balances(
    snapshots: DataFrame, shipment_lines: DataFrame, horizon: Horizon
) -> DataFrame:
    """Compute daily balances after each SKU's first stock count, using only receipts and demand.

    Unmet demand is lost, so the balance is floored at zero. This recursion has a closed form
    (Lindley, 1952): cumulative lost units equal the largest deficit so far in the unclamped
    running total.
    """
    cumulative_window = days_so_far("sku_id", "stock_date")
    sku_window = daily_window("sku_id", "stock_date")
    opening_date = F.expr("min(if(on_hand_qty IS NULL, NULL, stock_date))").over(
        cumulative_window
    )
    next_date = F.coalesce(F.lead("stock_date").over(sku_window), F.lit(horizon.end))
    horizon_snapshots = snapshots.filter(horizon.contains("snapshot_date"))
    horizon_receipts = shipment_lines.filter(horizon.contains("received_date"))
    daily_movements = (
        stock_days(horizon_snapshots, horizon_receipts)
        .withColumns({"opened_on": opening_date, "next_known": next_date})
        .filter("opened_on IS NOT NULL")
        .selectExpr(
            "*", "explode(sequence(0, datediff(next_known, stock_date) - 1)) AS gap"
        )
        .selectExpr(
            "sku_id",
            "date_add(stock_date, gap) AS stock_date",
            "if(gap = 0, received_qty, 0) AS received_qty",
            "if(gap = 0, coalesce(daily_demand_qty, 0L), 0) AS demand_qty",
            "if(gap = 0 AND stock_date = opened_on, on_hand_qty, NULL) AS opening_qty",
        )
    )
    unclamped = F.expr("sum(coalesce(opening_qty, received_qty - demand_qty))").over(
        cumulative_window
    )
    cumulative_lost = F.expr("max(if(opening_qty IS NULL, -unclamped, 0))").over(
        cumulative_window
    )
    return (
        daily_movements.withColumn("unclamped", unclamped)
        .withColumn("lost_so_far", cumulative_lost)
        .withColumn(
            "lost_qty", F.col("lost_so_far") - F.lag("lost_so_far").over(sku_window)
        )
        .filter("opening_qty IS NULL")
        .selectExpr(
            "sku_id",
            "stock_date",
            "received_qty",
            "demand_qty",
            "unclamped + lost_so_far AS balance_qty",
            "lost_qty",
            "balance_qty = 0 AS in_stockout",
        )
    )


def trailing_inventory_kpis(snapshots: DataFrame, days: int = 30) -> DataFrame:
    """Compute days of supply and turns over a trailing window so new days don't alter old rows."""
    rolling_sum = partial(trailing_sum, by="sku_id", day="snapshot_date", days=days)
    annual_demand_sql = (
        f"if(demand_days > 0, demand, NULL) / window_days * {DAYS_PER_YEAR}"
    )
    return (
        snapshots.withColumns(
            {
                "window_days": rolling_sum("1").cast("int"),
                "demand": rolling_sum("daily_demand_qty"),
                "demand_days": rolling_sum("int(daily_demand_qty IS NOT NULL)"),
                "stock": rolling_sum("on_hand_qty"),
                "counted_days": rolling_sum("int(on_hand_qty IS NOT NULL)"),
            }
        )
        .withColumn("mean_demand", F.try_divide("demand", "demand_days"))
        .selectExpr(
            "sku_id",
            "snapshot_date",
            "window_days",
            f"mean_demand AS avg_demand_{days}d",
            f"try_divide(on_hand_qty, greatest(mean_demand, 0)) AS days_of_supply_{days}d",
            f"try_divide({annual_demand_sql} * counted_days, stock) AS turns_{days}d",
        )
    )


def classify_by_demand(snapshots: DataFrame, skus: DataFrame) -> DataFrame:
    """Rank all SKUs by total demand and derive their ABC class and cumulative demand share."""
    demand = snapshots.groupBy("sku_id").agg(
        F.sum("daily_demand_qty").alias("total_demand")
    )
    ranked = RangePartitionedRows.of(
        skus.select("sku_id", "abc_class").join(demand, "sku_id", "left").fillna(0),
        F.desc("total_demand"),
        "sku_id",
    )
    sku_count, overall_demand = ranked.rows.agg(
        F.count("*"), F.sum("total_demand")
    ).first()
    abc_class_sql = f"""
        CASE WHEN position * 100 <= {sku_count * CLASS_A_PERCENT} THEN 'A'
             WHEN position * 100 <= {sku_count * CLASS_B_PERCENT} THEN 'B'
             ELSE 'C' END"""
    return ranked.with_sums(
        {"position": "1", "demand_so_far": "total_demand"}
    ).rows.selectExpr(
        "sku_id",
        "abc_class",
        "total_demand",
        "position",
        f"{abc_class_sql} AS derived_class",
        f"try_divide(demand_so_far, {overall_demand or 0}) AS cumulative_share",
    )


def demand_outliers(
    snapshots: DataFrame,
    history_days: int = 28,
    min_history_days: int = 14,
    max_z: float = 3,
) -> DataFrame:
    """Return SKU-days whose absolute demand z-score against preceding days exceeds ``max_z``."""
    prior_sum = partial(
        trailing_sum, by="sku_id", day="snapshot_date", days=history_days, lag=1
    )
    # Integer arithmetic keeps the variance of a constant series at exactly 0.
    variance_numerator_sql = (
        f"double(n * squares - {widen_to_decimal('total')} * total)"
    )
    return (
        snapshots.filter("daily_demand_qty IS NOT NULL")
        .withColumn(
            "square",
            F.expr(widen_to_decimal("bigint(daily_demand_qty) * daily_demand_qty")),
        )
        .withColumns(
            {
                "n": prior_sum("1"),
                "total": prior_sum("daily_demand_qty"),
                "squares": prior_sum("square"),
            }
        )
        .selectExpr(
            "sku_id",
            "snapshot_date",
            "daily_demand_qty",
            "int(n) AS history_days",
            "try_divide(total, n) AS mean_demand",
            f"sqrt(try_divide({variance_numerator_sql}, n * (n - 1))) AS sd_demand",
        )
        .withColumn(
            "z_score", F.expr("try_divide(daily_demand_qty - mean_demand, sd_demand)")
        )
        .filter(f"history_days >= {min_history_days} AND abs(z_score) > {max_z}")
        .filter(f"round(abs(z_score), 6) > {max_z}")
    )


def daily_receipts(
    spark: SparkSession, location: str, horizon: Horizon = HORIZON
) -> DataFrame:
    """Return the units received per SKU and day within the horizon."""
    return receipts_per_day(lots_during(ModelRegistry.at(spark, location), horizon))


def inventory_rollforward(
    spark: SparkSession, location: str, horizon: Horizon = HORIZON
) -> DataFrame:
    """Rebuild a dense daily stock balance per SKU from opening stock, receipts and demand."""
    models = ModelRegistry.at(spark, location)
    return roll_forward_balances(
        snapshots_during(models, horizon), lots_during(models, horizon), horizon
    )


def rolling_inventory_kpis(spark: SparkSession, location: str) -> DataFrame:
    """Return days of supply and inventory turns over a trailing 30-day window."""
    return trailing_inventory_kpis(
        *read_models(spark, location, "stg_inventory_snapshots")
    )


def abc_reclassification(spark: SparkSession, location: str) -> DataFrame:
    """Return each SKU's demand-based ABC class alongside its currently assigned class."""
    return classify_by_demand(
        *read_models(spark, location, "stg_inventory_snapshots", "stg_skus")
    )


def demand_anomalies(
    spark: SparkSession, location: str, into: Warehouse | None = None
) -> DataFrame:
    """Publish the mart of SKU-days whose demand is an outlier against the previous four weeks."""
    outliers = demand_outliers(*read_models(spark, location, "stg_inventory_snapshots"))
    into = into or Warehouse.scratch(spark)
    return into.mart("demand_anomalies").replace(outliers)
