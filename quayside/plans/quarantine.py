"""Build the marts from valid rows and quarantine invalid rows for inspection.

Mart joins would silently drop orphaned rows. Instead, every raw row is either used in the build or
quarantined with a reason, along with its dependent rows. Raw tables are not modified.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.models.lineage import ModelRegistry
from quayside.models.staging import cast_failure_sql, row_key, stage
from quayside.operators.counts import row_counts
from quayside.operators.frames import union_all
from quayside.operators.joins import lookup_join
from quayside.operators.sizing import (
    estimate_input_bytes,
    choose_join_hint,
    with_join_hint,
    estimate_task_count,
)
from quayside.plans.build import rebuild_marts
from quayside.quality.model_tests import run_model_tests
from quayside.quality.results import CheckResult, log_results
from quayside.schema import FOREIGN_KEYS, TABLES, SourceTable
from quayside.session import run_concurrently
from quayside.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class QuarantineBuildResult(NamedTuple):
    """Stored quarantined rows by table, valid and quarantined counts, and model test results."""

    quarantined: dict[SourceTable, DataFrame]
    counts: DataFrame
    checks: list[CheckResult]


def quarantine_rows(warehouse: Warehouse) -> dict[SourceTable, DataFrame]:
    """Quarantine each table's invalid rows as is, adding ``reason`` and ``column_name``.

    The first matching reason is used: a value fails to cast (``unreadable``), a foreign key is null
    or unmatched (``orphan``), or it references a quarantined row (``parent_quarantined``).
    """
    sorter = TopologicalSorter(
        {table: _get_parent_tables(table).values() for table in TABLES}
    )
    sorter.prepare()
    quarantined: dict[SourceTable, DataFrame] = {}

    def write_invalid_rows(table: SourceTable) -> DataFrame:
        invalid_df = _find_invalid_rows(warehouse, table, quarantined)
        return warehouse.table("quarantine", table.raw_name).replace(invalid_df)

    while ready_tables := sorter.get_ready():
        invalid_dfs = run_concurrently(
            warehouse.spark,
            [partial(write_invalid_rows, table) for table in ready_tables],
        )
        quarantined.update(zip(ready_tables, invalid_dfs, strict=True))
        sorter.done(*ready_tables)
    return quarantined


def _get_parent_tables(table: SourceTable) -> dict[str, SourceTable]:
    parents = {fk.column: fk.parent for fk in FOREIGN_KEYS if fk.child is table}
    return {column: parents[column] for column in table.columns if column in parents}


def _find_invalid_rows(
    warehouse: Warehouse,
    table: SourceTable,
    quarantined: Mapping[SourceTable, DataFrame],
) -> DataFrame:
    df = warehouse.read_raw(table)
    foreign_keys = _get_parent_tables(table)
    for column, parent in foreign_keys.items():
        (parent_key,) = parent.key
        invalid_parents = with_join_hint(
            quarantined[parent].select(parent_key, "reason")
        )
        parent_df = (
            warehouse.read_raw(parent)
            .select(parent_key)
            .join(invalid_parents, parent_key, "left")
        )
        parent_validity = parent_df.selectExpr(
            f"{parent_key} AS {column}", f"reason IS NULL AS _sound_{column}"
        )
        df = lookup_join(df, with_join_hint(parent_validity), column)
    failure_rules = [
        *[
            ("unreadable", column, cast_failure_sql(table, column))
            for column in table.typed_columns
        ],
        *[("orphan", column, f"_sound_{column} IS NULL") for column in foreign_keys],
        *[
            ("parent_quarantined", column, f"NOT _sound_{column}")
            for column in foreign_keys
        ],
    ]
    when_clauses = " ".join(
        f"WHEN {condition} THEN struct('{reason}' AS reason, '{column}' AS column_name)"
        for reason, column, condition in failure_rules
    )
    flagged_df = df.withColumn("fault", F.expr(f"CASE {when_clauses} END"))
    return flagged_df.filter("fault IS NOT NULL").select(
        *table.raw_schema.names, "fault.*"
    )


def _exclude_invalid_rows(
    df: DataFrame, invalid_df: DataFrame, table: SourceTable
) -> DataFrame:
    spark = df.sparkSession
    invalid_keys = invalid_df.select(*table.key)
    num_partitions = estimate_task_count(spark, estimate_input_bytes(df))
    if join_hint := choose_join_hint(
        spark, estimate_input_bytes(invalid_keys), num_partitions
    ):
        invalid_keys = invalid_keys.hint(join_hint)
        df = df.repartition(num_partitions, *table.key) if num_partitions else df
    return df.join(invalid_keys, list(table.key), "left_anti")


def build_from_valid_rows(warehouse: Warehouse) -> QuarantineBuildResult:
    """Quarantine invalid rows, rebuild the nine marts from valid rows, and run the model tests."""
    quarantined = quarantine_rows(warehouse)
    models = ModelRegistry(warehouse)
    raw_dfs = {table: warehouse.read_raw(table) for table in TABLES}
    models.use(
        (
            table.view_name,
            stage(_exclude_invalid_rows(df, quarantined[table], table), table),
        )
        for table, df in raw_dfs.items()
    )
    rebuild_marts(models)
    checks = [outcome.as_check() for outcome in run_model_tests(models)]
    log_results(checks)

    total_counts, quarantined_counts = (
        row_counts({table.raw_name: dfs[table] for table in TABLES}, "table_name")
        for dfs in (raw_dfs, quarantined)
    )
    counts = total_counts.join(
        quarantined_counts.toDF("table_name", "quarantined_rows"), "table_name"
    ).selectExpr(
        "table_name", "row_count - quarantined_rows AS sound_rows", "quarantined_rows"
    )
    counts = warehouse.table("ops", "quarantine_counts").replace(counts)
    for row in sorted(counts.collect()):
        log.info("%s: %d sound rows, %d quarantined", *row)
    return QuarantineBuildResult(quarantined, counts, checks)


def quarantine_and_build(spark: SparkSession, location: str) -> DataFrame:
    """Build the marts from valid rows and return a report of all quarantined rows."""
    result = build_from_valid_rows(Warehouse.sandbox(spark, location, in_catalog=True))
    return union_all(
        df.selectExpr(
            f"'{table.raw_name}' AS table_name",
            f"{row_key(table)} AS row_key",
            "reason",
            "column_name",
        )
        for table, df in result.quarantined.items()
    )
