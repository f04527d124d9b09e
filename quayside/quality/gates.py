"""Data quality gates for the daily run: freshness, row counts, null rates and scorecard checks.

Checks are declarative: add an entry below or pass a custom list. Each gate reports on all of its
checks and raises on the first failed check only if ``raise_on_failure`` is set.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import schema
from quayside.functions.dates import hours_between
from quayside.models.lineage import read_models
from quayside.operators.frames import union_all
from quayside.period import CHECK_CLOCK
from quayside.quality.results import CheckResult, enforce, results_of
from quayside.schema import LANDED_AT, SourceTable
from quayside.sources.warehouse import Warehouse


class FreshnessCheck(NamedTuple):
    table: SourceTable
    max_age_hours: float = 48


class RowCountCheck(NamedTuple):
    table: SourceTable
    min_rows: int


class NullRateCheck(NamedTuple):
    table: SourceTable
    column: str
    max_null_rate: float = 0


FRESHNESS_CHECKS = tuple(FreshnessCheck(table) for table in schema.TABLES)

# Minimum row count for each raw table.
ROW_COUNT_CHECKS = (
    RowCountCheck(schema.SUPPLIERS, 10),
    RowCountCheck(schema.SKUS, 100),
    RowCountCheck(schema.ORDERS, 100),
    RowCountCheck(schema.ORDER_LINES, 100),
    RowCountCheck(schema.SHIPMENTS, 100),
    RowCountCheck(schema.SHIPMENT_LINES, 100),
    RowCountCheck(schema.INSPECTIONS, 100),
    RowCountCheck(schema.SNAPSHOTS, 1000),
    RowCountCheck(schema.EVENTS, 1000),
)

# Nulls in these columns would silently produce incorrect KPIs.
NULL_RATE_CHECKS = (
    NullRateCheck(schema.SUPPLIERS, "supplier_id"),
    NullRateCheck(schema.SKUS, "sku_id"),
    NullRateCheck(schema.SKUS, "primary_supplier_id"),
    NullRateCheck(schema.ORDERS, "supplier_id"),
    NullRateCheck(schema.ORDERS, "order_date"),
    NullRateCheck(schema.ORDERS, "promised_date"),
    NullRateCheck(schema.ORDER_LINES, "po_id"),
    NullRateCheck(schema.ORDER_LINES, "sku_id"),
    NullRateCheck(schema.SHIPMENTS, "po_id"),
    NullRateCheck(schema.SHIPMENTS, "received_date"),
    NullRateCheck(schema.SHIPMENT_LINES, "received_qty"),
    NullRateCheck(schema.SNAPSHOTS, "on_hand_qty"),
)

_SCORECARD_INPUTS = ("kpi_supplier_scorecard", "dim_supplier")

# Maps each expectation to the SQL that counts its violations. Nulls pass the range checks.
SCORECARD_EXPECTATIONS = {
    "id_not_null": "count(is_scored) - count(supplier_id)",
    "id_unique": "count(is_scored) - count(DISTINCT supplier_id)",
    "rates_in_range": "count_if(otd_rate NOT BETWEEN 0 AND 1 OR fill_rate NOT BETWEEN 0 AND 1)",
    "score_in_range": "count_if(composite_score NOT BETWEEN 0 AND 100)",
    "row_per_supplier": "abs(count(is_scored) - count(is_supplier))",
}


class RawProfiles:
    """One-row profiles of raw tables: ``row_count``, ``newest_landed_at`` and ``<column>_nulls``.

    Spark prunes the aggregates that a report does not use.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def __getitem__(self, table: SourceTable) -> DataFrame:
        return self._warehouse.read_raw(table).selectExpr(
            f"'{table.raw_name}' AS table_name",
            "count(*) AS row_count",
            f"max({LANDED_AT}) AS newest_landed_at",
            *[
                f"count(*) - count({column}) AS {column}_nulls"
                for column in table.columns
            ],
        )


class _DailyProfiles(RawProfiles):
    """Cached profiles shared by the three raw-table gates, so each table is scanned only once."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._measuring, self._measured = Lock(), None

    def __getitem__(self, table: SourceTable) -> DataFrame:
        with self._measuring:
            if self._measured is None:
                metrics_df = union_all(map(self._needed, schema.TABLES))
                self._measured = metrics_df.sparkSession.createDataFrame(
                    metrics_df.toArrow()
                )
        return self._measured.filter(f"table_name = '{table.raw_name}'")

    def _needed(self, table: SourceTable) -> DataFrame:
        null_cols = [
            f"{check.column}_nulls"
            for check in NULL_RATE_CHECKS
            if check.table is table
        ]
        profile_df = super().__getitem__(table)
        return profile_df.selectExpr(
            "table_name", "row_count", "newest_landed_at", *null_cols
        )


def freshness_report(
    profiles: RawProfiles,
    as_of: datetime,
    checks: Sequence[FreshnessCheck] = FRESHNESS_CHECKS,
) -> DataFrame:
    """Check the age of each table's latest row. An empty table fails."""
    latest_df = union_all(
        profiles[check.table].selectExpr(
            f"{check_no} AS check_no",
            "table_name",
            "newest_landed_at",
            f"double({check.max_age_hours}) AS max_age_hours",
        )
        for check_no, check in enumerate(checks, 1)
    )
    return (
        latest_df.withColumn(
            "age_hours", hours_between("newest_landed_at", F.lit(as_of))
        )
        .withColumn("passed", F.expr("(age_hours <= max_age_hours) IS TRUE"))
        .drop("max_age_hours")
    )


def row_count_report(
    profiles: RawProfiles, checks: Sequence[RowCountCheck] = ROW_COUNT_CHECKS
) -> DataFrame:
    """Check each table's row count against its minimum."""
    return union_all(
        profiles[check.table].selectExpr(
            f"{check_no} AS check_no",
            "table_name",
            "row_count",
            f"{check.min_rows}L AS min_rows",
            f"row_count >= {check.min_rows} AS passed",
        )
        for check_no, check in enumerate(checks, 1)
    )


def null_rate_report(
    profiles: RawProfiles, checks: Sequence[NullRateCheck] = NULL_RATE_CHECKS
) -> DataFrame:
    """Check each column's null rate, scanning each table once. An empty table fails."""
    structs_by_table: dict[SourceTable, list[str]] = {}
    for check_no, check in enumerate(checks, 1):
        structs_by_table.setdefault(check.table, []).append(
            f"""struct({check_no} AS check_no,
                       table_name,
                       '{check.column}' AS column_name,
                       row_count,
                       {check.column}_nulls AS null_count,
                       double({check.max_null_rate}) AS max_null_rate)"""
        )
    counts_df = union_all(
        profiles[table].selectExpr(f"array({', '.join(structs)}) AS checks")
        for table, structs in structs_by_table.items()
    )
    return (
        counts_df.selectExpr("inline(checks)")
        .withColumn("null_rate", F.try_divide("null_count", "row_count"))
        .withColumn("passed", F.expr("(null_rate <= max_null_rate) IS TRUE"))
        .drop("max_null_rate")
    )


def scorecard_report(scorecard_df: DataFrame, suppliers_df: DataFrame) -> DataFrame:
    """Count the violations of each scorecard expectation in a single aggregation."""
    scored_df = scorecard_df.selectExpr("*", "true AS is_scored")
    checks_sql = ", ".join(
        f"struct({check_no} AS check_no, '{name}' AS expectation, {violations_sql} AS violations)"
        for check_no, (name, violations_sql) in enumerate(
            SCORECARD_EXPECTATIONS.items(), 1
        )
    )
    return (
        union_all([scored_df, suppliers_df.selectExpr("true AS is_supplier")])
        .selectExpr(f"array({checks_sql}) AS checks")
        .selectExpr("inline(checks)")
        .withColumn("passed", F.expr("violations = 0"))
    )


def freshness_results(report: DataFrame) -> list[CheckResult]:
    return results_of(
        report, "freshness {table_name}: age of newest row in hours is {age_hours}"
    )


def row_count_results(report: DataFrame) -> list[CheckResult]:
    return results_of(
        report, "row_count {table_name}: {row_count} rows, {min_rows} required"
    )


def null_rate_results(report: DataFrame) -> list[CheckResult]:
    return results_of(
        report,
        "null_rate {table_name}.{column_name}: {null_count} nulls in {row_count} rows",
    )


def scorecard_results(report: DataFrame) -> list[CheckResult]:
    return results_of(report, "mart_quality {expectation}: {violations} violations")


def build_daily_gates(
    warehouse: Warehouse, as_of: datetime
) -> dict[str, Callable[[], list[CheckResult]]]:
    """Return the four gates for a built warehouse as callables, by name and in execution order."""

    def check_mart_quality() -> list[CheckResult]:
        marts = [warehouse.mart(name).read() for name in _SCORECARD_INPUTS]
        return scorecard_results(scorecard_report(*marts))

    profiles = _DailyProfiles(warehouse)
    return {
        "freshness": lambda: freshness_results(freshness_report(profiles, as_of)),
        "row_count": lambda: row_count_results(row_count_report(profiles)),
        "null_rate": lambda: null_rate_results(null_rate_report(profiles)),
        "mart_quality": check_mart_quality,
    }


def gate_freshness(
    spark: SparkSession,
    location: str,
    as_of: datetime = CHECK_CLOCK,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Check freshness to detect sources that have silently stopped delivering data."""
    report = freshness_report(_load_profiles(spark, location), as_of)
    if raise_on_failure:
        enforce(freshness_results(report))
    return report


def gate_row_counts(
    spark: SparkSession, location: str, raise_on_failure: bool = False
) -> DataFrame:
    """Check row counts to detect empty or truncated loads."""
    report = row_count_report(_load_profiles(spark, location))
    if raise_on_failure:
        enforce(row_count_results(report))
    return report


def gate_null_rates(
    spark: SparkSession, location: str, raise_on_failure: bool = False
) -> DataFrame:
    """Check that business-critical columns contain no nulls."""
    report = null_rate_report(_load_profiles(spark, location))
    if raise_on_failure:
        enforce(null_rate_results(report))
    return report


def gate_mart_expectations(
    spark: SparkSession, location: str, raise_on_failure: bool = False
) -> DataFrame:
    """Check that the scorecard has valid keys, rates and scores, and one row per supplier."""
    report = scorecard_report(*read_models(spark, location, *_SCORECARD_INPUTS))
    if raise_on_failure:
        enforce(scorecard_results(report))
    return report


def dq_source_freshness(
    spark: SparkSession,
    location: str,
    as_of: datetime = CHECK_CLOCK,
    warn_after_hours: float = 24,
    error_after_hours: float = 72,
) -> DataFrame:
    """Assign each source a pass, warn or error status based on the age of its latest row."""
    age = F.col("age_hours")
    status = (
        F.when(age <= warn_after_hours, "pass")
        .when(age <= error_after_hours, "warn")
        .otherwise("error")
    )
    return freshness_report(_load_profiles(spark, location), as_of).select(
        "table_name", "newest_landed_at", "age_hours", status.alias("status")
    )


def _load_profiles(spark: SparkSession, location: str) -> RawProfiles:
    return RawProfiles(Warehouse(spark, location))
