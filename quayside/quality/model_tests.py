"""Declarative data tests that run against the staging views and marts on every build."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.models.lineage import STAGING_VIEWS, ModelRegistry
from quayside.operators.counts import resolved_references, value_counts
from quayside.operators.frames import create_small_df, union_all
from quayside.quality.results import CheckResult
from quayside.session import run_concurrently


class ColumnTest(NamedTuple):
    model: str
    column: str
    test: str


class RelationshipTest(NamedTuple):
    model: str
    column: str
    parent: str


class ValueRangeTest(NamedTuple):
    name: str
    model: str
    column: str
    low: float
    high: float


class ModelTestResult(NamedTuple):
    """The failure count for a single model test."""

    model: str
    test: str
    failures: int

    def as_check(self) -> CheckResult:
        message = f"model_test {self.model} {self.test}: {self.failures} failures"
        return CheckResult(message, self.failures == 0)


MODEL_KEYS = {
    **{
        name: table.key[0]
        for name, table in STAGING_VIEWS.items()
        if len(table.key) == 1
    },
    "dim_supplier": "supplier_id",
    "dim_sku": "sku_id",
    "fct_purchase_order_lines": "po_line_id",
    "fct_shipments": "shipment_id",
    "fct_quality_inspections": "inspection_id",
    "fct_inventory_daily": "inventory_day_key",
    "kpi_supplier_scorecard": "supplier_id",
    "kpi_supplier_monthly": "supplier_month_key",
    "kpi_sku_inventory": "sku_id",
}

COLUMN_TESTS = (
    *[ColumnTest(model, key, "not_null") for model, key in MODEL_KEYS.items()],
    *[ColumnTest(model, key, "unique") for model, key in MODEL_KEYS.items()],
    ColumnTest("fct_purchase_order_lines", "supplier_id", "not_null"),
    ColumnTest("fct_purchase_order_lines", "sku_id", "not_null"),
    ColumnTest("fct_shipments", "supplier_id", "not_null"),
    ColumnTest("fct_quality_inspections", "supplier_id", "not_null"),
    ColumnTest("fct_inventory_daily", "sku_id", "not_null"),
)

# Business keys that should be unique, with composite key columns separated by "|". These detect
# a lot inspected twice, a SKU listed twice on an order, or one movement with two event IDs.
# Duplicates are reported but do not fail the build.
BUSINESS_KEY_TESTS = (
    ColumnTest("stg_quality_inspections", "shipment_line_id", "unique"),
    ColumnTest("stg_purchase_order_lines", "po_id|sku_id", "unique"),
    ColumnTest(
        "stg_material_flow_events",
        "event_type|sku_id|qty|event_ts|reference_type|reference_id",
        "unique",
    ),
)

RELATIONSHIP_TESTS = (
    RelationshipTest("dim_sku", "primary_supplier_id", "dim_supplier"),
    RelationshipTest("fct_purchase_order_lines", "supplier_id", "dim_supplier"),
    RelationshipTest("fct_purchase_order_lines", "sku_id", "dim_sku"),
    RelationshipTest("fct_shipments", "supplier_id", "dim_supplier"),
    RelationshipTest("fct_quality_inspections", "supplier_id", "dim_supplier"),
    RelationshipTest("fct_quality_inspections", "sku_id", "dim_sku"),
    RelationshipTest("fct_inventory_daily", "sku_id", "dim_sku"),
    RelationshipTest("kpi_supplier_monthly", "supplier_id", "dim_supplier"),
)

VALUE_RANGE_TESTS = (
    ValueRangeTest("scorecard.otd_rate", "kpi_supplier_scorecard", "otd_rate", 0, 1),
    ValueRangeTest("scorecard.fill_rate", "kpi_supplier_scorecard", "fill_rate", 0, 1),
    ValueRangeTest(
        "scorecard.composite_score", "kpi_supplier_scorecard", "composite_score", 0, 100
    ),
    ValueRangeTest(
        "sku_inventory.stockout_frequency",
        "kpi_sku_inventory",
        "stockout_frequency",
        0,
        1,
    ),
    ValueRangeTest(
        "po_lines.line_fill_rate", "fct_purchase_order_lines", "line_fill_rate", 0, 1
    ),
)


def column_test_report(
    models: ModelRegistry, tests: Sequence[ColumnTest] = COLUMN_TESTS
) -> DataFrame:
    """Count failures per test: rows with nulls (``not_null``) or duplicated values (``unique``)."""
    columns = list(dict.fromkeys((test.model, test.column) for test in tests))
    key_indices = [
        index for index, column in enumerate(columns) if (*column, "unique") in tests
    ]
    # For columns tested only for nulls, blank the non-null values to avoid shuffling them.
    sources = [
        (
            models[model],
            column if index in key_indices else f"if({column} IS NULL, NULL, '')",
        )
        for index, (model, column) in enumerate(columns)
    ]
    failure_counts_df = (
        value_counts(sources, key_indices)
        .groupBy("source_no")
        .agg(
            F.expr("sum(row_count) FILTER (WHERE value IS NULL) AS nulls"),
            F.expr("count(value) FILTER (WHERE row_count > 1) AS repeats"),
        )
    )
    tests_df = create_small_df(
        models.warehouse.spark,
        [(columns.index((test.model, test.column)), *test) for test in tests],
        "source_no int, model_name string, column_name string, test_name string",
    )
    return tests_df.join(failure_counts_df, "source_no", "left").selectExpr(
        "model_name",
        "column_name",
        "test_name",
        "coalesce(if(test_name = 'unique', repeats, nulls), 0) AS failures",
        "failures = 0 AS passed",
    )


def find_rows_with_nulls(
    models: ModelRegistry, tests: Sequence[ColumnTest] = COLUMN_TESTS
) -> DataFrame:
    """Return the primary keys of rows that fail a ``not_null`` test on a non-key column."""
    return union_all(
        models[model]
        .filter(f"{column} IS NULL")
        .selectExpr(
            f"'{model}' AS model_name",
            f"'{column}' AS column_name",
            f"{MODEL_KEYS[model]} AS id",
        )
        for model, column, test in tests
        if test == "not_null" and column != MODEL_KEYS[model]
    )


def find_duplicate_values(
    models: ModelRegistry,
    tests: Sequence[ColumnTest] = COLUMN_TESTS + BUSINESS_KEY_TESTS,
) -> DataFrame:
    """Return values that fail a ``unique`` test, with their row count and min and max primary key.

    Rows with a null in any tested column are skipped.
    """

    def select_keys(model: str, columns: str) -> DataFrame:
        value_sql = " || '|' || ".join(
            f"string({column})" for column in columns.split("|")
        )
        return models[model].selectExpr(
            f"'{model}' AS model_name",
            f"'{columns}' AS column_name",
            f"{value_sql} AS repeated_value",
            f"{MODEL_KEYS[model]} AS row_key",
        )

    return (
        union_all(
            select_keys(model, columns)
            for model, columns, test in tests
            if test == "unique"
        )
        .filter("repeated_value IS NOT NULL")
        .groupBy("model_name", "column_name", "repeated_value")
        .agg(
            F.count("*").alias("row_count"),
            F.min("row_key").alias("first_row_key"),
            F.max("row_key").alias("last_row_key"),
        )
        .filter("row_count > 1")
    )


def find_orphan_keys(
    models: ModelRegistry,
    relationships: Sequence[RelationshipTest] = RELATIONSHIP_TESTS,
) -> DataFrame:
    """Return non-null foreign keys missing from the parent model, with a row count for each."""
    resolved_df = resolved_references(
        [(models[model], column, parent) for model, column, parent in relationships],
        {
            parent: models[parent].select(MODEL_KEYS[parent])
            for _, _, parent in relationships
        },
    )
    tests_df = create_small_df(
        models.warehouse.spark,
        [
            (index, model, column)
            for index, (model, column, _) in enumerate(relationships)
        ],
        "source_no int, model_name string, column_name string",
    )
    return (
        resolved_df.filter("value IS NOT NULL AND NOT is_found")
        .join(tests_df, "source_no")
        .selectExpr(
            "model_name",
            "column_name",
            "value AS missing_value",
            "parent AS parent_model",
            "row_count",
        )
    )


def find_out_of_range_values(
    models: ModelRegistry, ranges: Sequence[ValueRangeTest] = VALUE_RANGE_TESTS
) -> DataFrame:
    """Return out-of-range values, scanning each model once. Bounds are inclusive and nulls pass."""
    stack_args: dict[str, list[str]] = {}
    for name, model, column, low, high in ranges:
        violation_sql = (
            f"if({column} NOT BETWEEN {low} AND {high}, double({column}), NULL)"
        )
        stack_args.setdefault(model, []).append(
            f"'{name}', {MODEL_KEYS[model]}, {violation_sql}"
        )
    return union_all(
        models[model].selectExpr(
            f"stack({len(args)}, {', '.join(args)}) AS (check_name, id, value)"
        )
        for model, args in stack_args.items()
    ).filter("value IS NOT NULL")


def run_model_tests(
    models: ModelRegistry, selected_models: Collection[str] | None = None
) -> list[ModelTestResult]:
    """Run all declared tests, or only those that involve any of ``selected_models``.

    The value range checks are reported as a single scorecard test.
    """

    def is_selected(*model_names: str) -> bool:
        return selected_models is None or any(
            model in selected_models for model in model_names
        )

    columns = [test for test in COLUMN_TESTS if is_selected(test.model)]
    relationships = [
        test for test in RELATIONSHIP_TESTS if is_selected(test.model, test.parent)
    ]
    ranges = (
        VALUE_RANGE_TESTS
        if is_selected(*[test.model for test in VALUE_RANGE_TESTS])
        else ()
    )
    suites = (
        (_run_column_tests, columns),
        (_run_relationship_tests, relationships),
        (_run_range_tests, ranges),
    )
    jobs = [partial(runner, models, tests) for runner, tests in suites if tests]
    return list(chain.from_iterable(run_concurrently(models.warehouse.spark, jobs)))


def _run_column_tests(
    models: ModelRegistry, tests: Sequence[ColumnTest]
) -> list[ModelTestResult]:
    failures = {
        tuple(row[:3]): row.failures
        for row in column_test_report(models, tests).collect()
    }
    return [
        ModelTestResult(test.model, f"{test.test}({test.column})", failures[test])
        for test in tests
    ]


def _run_relationship_tests(
    models: ModelRegistry, tests: Sequence[RelationshipTest]
) -> list[ModelTestResult]:
    orphans_df = (
        find_orphan_keys(models, tests)
        .groupBy("model_name", "column_name")
        .sum("row_count")
    )
    orphan_counts = {
        (model, column): count for model, column, count in orphans_df.collect()
    }
    return [
        ModelTestResult(
            model, f"relationship({column})", orphan_counts.get((model, column), 0)
        )
        for model, column, _ in tests
    ]


def _run_range_tests(
    models: ModelRegistry, tests: Sequence[ValueRangeTest]
) -> list[ModelTestResult]:
    failures = find_out_of_range_values(models, tests).count()
    return [ModelTestResult("kpi_supplier_scorecard", "kpi_value_ranges", failures)]


def dq_not_null_unique(spark: SparkSession, location: str) -> DataFrame:
    """Return the not-null and uniqueness test results for the staging views and marts."""
    return column_test_report(ModelRegistry.at(spark, location))


def dq_not_null(spark: SparkSession, location: str) -> DataFrame:
    """List fact rows with a null supplier or SKU ID so they can be traced and corrected."""
    return find_rows_with_nulls(ModelRegistry.at(spark, location))


def dq_unique(spark: SparkSession, location: str) -> DataFrame:
    """List duplicate primary and business keys so the affected rows can be traced."""
    return find_duplicate_values(ModelRegistry.at(spark, location))


def dq_relationships(spark: SparkSession, location: str) -> DataFrame:
    """List supplier and SKU IDs in the marts that are missing from their dimension table."""
    return find_orphan_keys(ModelRegistry.at(spark, location))


def dq_kpi_value_ranges(spark: SparkSession, location: str) -> DataFrame:
    """List mart rows with a rate outside [0, 1] or a score outside [0, 100]."""
    return find_out_of_range_values(ModelRegistry.at(spark, location))
