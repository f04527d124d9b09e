"""Type 2 slowly changing dimension for supplier terms, which the catalog upsert overwrites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.running import RangePartitionedRows
from quayside.schema import SUPPLIERS
from quayside.sources import catalog
from quayside.sources.archive import FeedArchive
from quayside.sources.feed import field_text_sql
from quayside.sources.warehouse import Warehouse

TRACKED_COLUMNS = ("tier", "promised_lead_time_days")


def build_supplier_history(
    pages: DataFrame, tracked_cols: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Return one row per supplier version, starting a new version when a tracked column changes."""
    version_starts = (
        _forward_fill_tracked_columns(pages, tracked_cols)
        .filter("starts_version")
        .select(
            "supplier_id",
            "load_id",
            *tracked_cols,
            F.col("fetched_at").alias("valid_from"),
        )
    )
    versions = (
        RangePartitionedRows.of(version_starts, "supplier_id", "load_id")
        .with_sums({"version_no": "1"}, by=["supplier_id"])
        .rows
    )
    version_ends = versions.selectExpr(
        "supplier_id", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return versions.join(
        version_ends, ["supplier_id", "version_no"], "left"
    ).selectExpr(
        "supplier_id",
        "int(version_no) AS version_no",
        *tracked_cols,
        "valid_from",
        "valid_to",
    )


def _forward_fill_tracked_columns(
    pages: DataFrame, tracked_cols: Sequence[str]
) -> DataFrame:
    """Forward-fill each supplier's tracked columns across pages and flag version starts."""
    records = catalog.accepted_records(
        catalog.validate_pages(pages.filter(F.col("endpoint") == SUPPLIERS.name))
    )
    page_updates = records.groupBy(
        F.expr(field_text_sql("'supplier_id'")).alias("supplier_id"),
        "load_id",
        "fetched_at",
    ).agg(
        *[
            F.expr(
                f"max(struct(load_id, record_no, {field_text_sql(repr(column))} AS value)) "
                f"FILTER (WHERE array_contains(supplied, '{column}')) AS new_{column}"
            )
            for column in tracked_cols
        ]
    )
    previous_cols = {f"old_{column}": f"new_{column}" for column in tracked_cols} | {
        "last_seen": "load_id"
    }
    changed_sql = " OR ".join(
        f"{column} IS DISTINCT FROM old_{column}.value" for column in tracked_cols
    )
    return (
        RangePartitionedRows.of(page_updates, "supplier_id", "load_id")
        .with_earlier_max(previous_cols, by=["supplier_id"])
        .rows.withColumns(
            {
                column: F.expr(f"coalesce(new_{column}, old_{column}).value")
                for column in tracked_cols
            }
        )
        .withColumn("starts_version", F.expr(f"last_seen IS NULL OR {changed_sql}"))
    )


def supplier_catalog_history(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return the history of each supplier's tier and promised lead time."""
    pages = catalog.read_pages(spark, FeedArchive(spark, location).catalog)
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.mart("supplier_catalog_history").replace(
        build_supplier_history(pages)
    )
