"""Merge changes into the monthly supplier mart and report which months were restated."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quayside.models.lineage import ModelRegistry
from quayside.operators.joins import null_safe_anti_join
from quayside.period import LOAD_CLOCK
from quayside.plans.landing import FeedSources, land
from quayside.schema import DOMAINS, SKUS
from quayside.session import run_concurrently
from quayside.sources.archive import FeedArchive
from quayside.sources.warehouse import Warehouse

MART = "kpi_supplier_monthly"

_MERGE_KEY = ("supplier_month_key", "supplier_id", "month")
_INPUT_TABLES = (SKUS, *DOMAINS["procurement"])


def compute_row_changes(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return changed keys with their ``change_type`` and new values, using null-safe comparison."""
    value_cols_sql = ", ".join(
        column for column in new_df.columns if column not in key_cols
    )
    before_df, after_df = (
        df.selectExpr(
            f"struct({', '.join(key_cols)}) AS key",
            f"struct({value_cols_sql}) AS {alias}",
        )
        for df, alias in ((old_df, "old"), (new_df, "new"))
    )
    change_type_sql = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    return (
        before_df.join(after_df, "key", "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr("key.*", f"{change_type_sql} AS change_type", "new.*")
    )


def merge_monthly_mart(warehouse: Warehouse) -> DataFrame:
    """Recompute the mart from the raw tables, merge the result, and return the stored changes.

    Every month is recomputed because corrections can affect any past period: a corrected date moves
    rows between months, and past defects are reattributed when the primary supplier changes.
    """
    mart = warehouse.mart(MART)
    changes = warehouse.table("ops", f"{MART}_changes").replace(
        compute_row_changes(mart.read(), ModelRegistry(warehouse)[MART], _MERGE_KEY)
    )
    upserts = changes.filter("change_type != 'delete'").drop("change_type")
    mart.replace(
        null_safe_anti_join(mart.read(), changes, _MERGE_KEY).unionByName(upserts)
    )
    return changes


def supplier_monthly_merge(
    spark: SparkSession, location: str, clock: datetime = LOAD_CLOCK
) -> DataFrame:
    """Publish the monthly mart, land the CSV drop, merge, and return restated supplier-months."""
    warehouse = Warehouse.sandbox(spark, location)
    restore_drop = partial(FeedArchive(spark, location).restore_drop, _INPUT_TABLES)
    drop_dir, _ = run_concurrently(
        spark, [restore_drop, partial(ModelRegistry(warehouse).publish, MART)]
    )
    land(warehouse, FeedSources(drop=drop_dir), clock, _INPUT_TABLES)
    changes = merge_monthly_mart(warehouse).filter("supplier_month_key IS NOT NULL")
    leading_cols = ["supplier_month_key", "change_type"]
    return changes.select(
        *leading_cols, *[name for name in changes.columns if name not in leading_cols]
    )
