"""Joins that stay parallel when the join key is skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to ``lookup_df``, which has one row per key.

    Spark broadcasts ``lookup_df`` if it is small enough, and otherwise splits skewed partitions.
    However, it skips skew handling when another operator relies on the join's partitioning, so an
    adjacent aggregation on the same key would leave a hot key in a single task. Adding a hash of
    the key to the join keys gives the join its own partitioning.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = f"hash({', '.join(join_keys)}) AS _key_hash"
    left = df.selectExpr("*", key_hash)
    right = lookup_df.selectExpr("*", key_hash)
    return left.join(right, [*join_keys, "_key_hash"], how).drop("_key_hash")


def null_safe_anti_join(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` with no matching key in ``other_df``, treating nulls as equal."""
    other_keys = other_df.selectExpr(
        *[f"{column} AS _taken_{column}" for column in join_keys]
    )
    join_condition = " AND ".join(
        f"{column} <=> _taken_{column}" for column in join_keys
    )
    return df.join(other_keys, F.expr(join_condition), "left_anti")


def as_of_join(df: DataFrame, history_df: DataFrame, by: str, day: str) -> DataFrame:
    """Join each row to the latest ``history_df`` row for its key, on or before its ``day``.

    Both inputs must have at most one row per key and day. They are unioned and the history values
    are forward-filled, which takes one shuffle and avoids joining each row to its key's full history.
    """
    value_columns = [column for column in history_df.columns if column not in (by, day)]
    history_entries = history_df.select(
        by, day, F.struct(*value_columns).alias("_entry")
    )
    fill_window = (
        Window.partitionBy(by)
        .orderBy(day, "_is_row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(history_entries, allowMissingColumns=True)
        .withColumn("_is_row", F.col("_entry").isNull())
        .withColumn("_entry", F.last("_entry", ignorenulls=True).over(fill_window))
        .filter("_is_row")
        .select(*df.columns, "_entry.*")
    )
