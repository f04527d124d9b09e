"""Export the staged source tables as CSV, and restore a warehouse from an export."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.models.lineage import ModelRegistry
from quayside.operators.counts import value_counts
from quayside.operators.frames import create_small_df, union_all
from quayside.period import LOAD_CLOCK
from quayside.plans.landing import FeedSources, land, require_complete
from quayside.schema import TABLES, SourceTable
from quayside.session import run_concurrently
from quayside.sources.csv_export import profile_csv, write_csv
from quayside.sources.files import ManagedFolder, StoragePath
from quayside.sources.scratch import session_folder
from quayside.sources.versions import VersionedFolder
from quayside.sources.warehouse import Warehouse


def export_tables(warehouse: Warehouse, destination: str | StoragePath) -> StoragePath:
    """Export all nine tables, one subfolder each, and return the export folder.

    The export is a new version under ``destination``. It supersedes the previous version only
    after every table is written, so consumers never see a mix of two exports.
    """
    models = ModelRegistry(warehouse)
    exports = VersionedFolder(StoragePath(warehouse.spark, destination))
    with exports.new_version("export") as export_dir:

        def export_table(table: SourceTable) -> None:
            write_csv(
                models[table.view_name], ManagedFolder(export_dir, table.file_name)
            )

        run_concurrently(
            warehouse.spark, [partial(export_table, table) for table in TABLES]
        )
    return export_dir


def find_latest_export(spark: SparkSession, destination: str) -> StoragePath | None:
    """Return the latest complete export under ``destination``, or None if there is none."""
    versions = VersionedFolder(StoragePath(spark, destination)).published()
    return next((version.path for version in versions), None)


def restore_tables(
    warehouse: Warehouse, export_dir: str | StoragePath, clock: datetime
) -> None:
    """Land the export at ``export_dir``, or the latest one under it, preserving multiline values.

    Nulls are restored as empty strings. A missing or rejected file raises an error after the
    other files have landed.
    """
    source_dir = find_latest_export(warehouse.spark, str(export_dir)) or export_dir
    loads = land(
        warehouse,
        FeedSources(drop=str(source_dir), multiline=True),
        clock,
        few_repeats=True,
    )
    require_complete(loads, expect_files=True)


def profile_raw_text(warehouse: Warehouse) -> DataFrame:
    """Profile the text in each raw table column, for reconciling two copies of the data."""
    raw_dfs = {table: warehouse.read_raw(table) for table in TABLES}
    columns = [(table, column) for table in TABLES for column in table.columns]
    key_indices = [
        index for index, (table, column) in enumerate(columns) if table.key == (column,)
    ]
    counts = value_counts(
        [(raw_dfs[table], column) for table, column in columns], key_indices
    )
    column_stats = counts.groupBy("source_no").agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("sum(row_count) FILTER (WHERE value = '') AS empty_values"),
        F.expr(
            r"sum(row_count) FILTER (WHERE value RLIKE r'[\r\n]') AS multiline_values"
        ),
        F.expr("count(value) AS distinct_values"),
        F.expr("sum(row_count * length(value)) AS text_length"),
    )
    column_metadata = create_small_df(
        warehouse.spark,
        [
            (index, table.raw_name, column)
            for index, (table, column) in enumerate(columns)
        ],
        "source_no int, table_name string, column_name string",
    )
    return (
        column_metadata.join(column_stats, "source_no", "left")
        .drop("source_no")
        .fillna(0)
    )


def export_csv_drop(spark: SparkSession, location: str) -> DataFrame:
    """Export the source tables and return a profile of the written files."""
    export_dir = export_tables(Warehouse(spark, location), session_folder(spark))
    return union_all(
        profile_csv(export_dir / table.file_name, table) for table in TABLES
    )


def restore_from_export(
    spark: SparkSession, location: str, clock: datetime = LOAD_CLOCK
) -> DataFrame:
    """Test recovery: export the tables, restore them into an empty warehouse, and profile it."""
    restored_warehouse = Warehouse.scratch(spark)
    export_dir = export_tables(Warehouse(spark, location), session_folder(spark))
    restore_tables(restored_warehouse, export_dir, clock)
    return profile_raw_text(restored_warehouse)
