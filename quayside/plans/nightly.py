"""Incrementally land a drop folder, ingesting only new files on each run.

Reprocessing old files would overwrite newer values and make a stale source appear fresh, so the
warehouse tracks the files processed by each completed run.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.dates import hours_between
from quayside.operators.frames import create_small_df
from quayside.period import NIGHTLY_CLOCKS
from quayside.plans.landing import TableHook, TableLoadResult, land_feeds
from quayside.plans.landing_queries import raw_table_figures
from quayside.quality.gates import FRESHNESS_CHECKS
from quayside.schema import TABLES
from quayside.sources import csv_drop
from quayside.sources.archive import FeedArchive
from quayside.sources.csv_drop import DropFile
from quayside.sources.files import StoragePath
from quayside.sources.scratch import session_folder, temporary_folder
from quayside.sources.tables import StoredTable
from quayside.sources.warehouse import Warehouse

_FILE_KEY = ["file_id", "table_name", "revision"]
_FILE_SCHEMA = "file_id bigint, table_name string, revision bigint"


class IngestedFiles(NamedTuple):
    """Files ingested by a run. Each outcome is (file ID, table name, rejection reason or None)."""

    keys: list[tuple[int, str, int]]
    outcomes: list[tuple[int, str, str | None]]
    loads: list[TableLoadResult]


def taken_files(warehouse: Warehouse) -> StoredTable:
    """Return the log of files landed or rejected by completed runs, with each run's timestamp."""
    return warehouse.table("ops", "taken_files")


def get_run_history(warehouse: Warehouse) -> StoredTable:
    """Return the table of reports from all ``land_night`` runs."""
    return warehouse.table("ops", "landing_runs")


def find_new_files(
    warehouse: Warehouse, drop_dir: str
) -> dict[tuple[int, str, int], DropFile]:
    """Return the files not yet processed by a completed run, indexed by file key.

    A numbered folder is skipped once a file for every table has been processed from it.
    Incomplete folders are rescanned to pick up late-arriving files.
    """
    spark = warehouse.spark
    file_log = taken_files(warehouse)
    if not file_log.exists():
        return {
            _get_file_key(spark, file): file
            for file in csv_drop.list_drop_files(spark, drop_dir)
        }
    processed_df = file_log.read()
    complete_folders = (
        processed_df.filter("file_id != 0")
        .groupBy("file_id")
        .count()
        .filter(f"count = {len(TABLES)}")
    )
    files = {
        _get_file_key(spark, file): file
        for file in csv_drop.list_drop_files(spark, drop_dir, closed=complete_folders)
    }
    unprocessed_df = create_small_df(spark, files, _FILE_SCHEMA).join(
        processed_df, _FILE_KEY, "left_anti"
    )
    return {key: files[key] for key in map(tuple, unprocessed_df.collect())}


def land_new_files(
    warehouse: Warehouse,
    drop_dir: str,
    clock: datetime,
    before_table: TableHook | None = None,
    multiline: bool = False,
) -> IngestedFiles:
    """Land unprocessed files. They are treated as new until ``mark_processed`` is called."""
    files = find_new_files(warehouse, drop_dir)
    with temporary_folder(warehouse.spark) as work_dir:
        feed = csv_drop.build_csv_feed(
            csv_drop.read_lines(list(files.values()), work_dir, multiline), work_dir
        )
        loads = land_feeds(warehouse, [feed], clock, before_table=before_table)
        outcomes = feed.loads.select("load_id", "table_name", "reason").collect()
    return IngestedFiles(
        list(files), sorted(outcomes, key=lambda outcome: outcome[:2]), loads
    )


def mark_processed(
    warehouse: Warehouse, new_files: IngestedFiles, clock: datetime
) -> None:
    """Complete a run by marking its files as processed, so later runs skip them."""
    file_keys = create_small_df(warehouse.spark, new_files.keys, _FILE_SCHEMA)
    taken_files(warehouse).merge(
        file_keys.withColumn("run_clock", F.lit(clock)), _FILE_KEY
    )


def _get_file_key(spark: SparkSession, file: DropFile) -> tuple[int, str, int]:
    """Return a file's key as (file ID, table name, revision).

    Files outside numbered folders are overwritten nightly, so modification time is their revision.
    """
    revision = 0 if file.file_id else StoragePath(spark, file.path).modified_at()
    return file.file_id, file.table.raw_name, revision


def land_night(
    warehouse: Warehouse, drop_dir: str, clock: datetime, multiline: bool = False
) -> DataFrame:
    """Land new files and record per-table results in the run history, without building marts.

    A table passes if it is fresh, at least one file landed, and none were rejected. If a table
    fails, the run still completes and nothing is rolled back.
    """
    new_files = land_new_files(warehouse, drop_dir, clock, multiline=multiline)
    max_age_hours = {
        check.table: float(check.max_age_hours) for check in FRESHNESS_CHECKS
    }
    load_stats = create_small_df(
        warehouse.spark,
        [
            (
                load.table.raw_name,
                *load.tally(csv_drop.FEED_NAME),
                max_age_hours[load.table],
            )
            for load in new_files.loads
        ],
        "table_name string, files_landed bigint, files_refused bigint, rows_upserted bigint, "
        "max_age_hours double",
    )
    report = (
        load_stats.join(raw_table_figures(warehouse), "table_name")
        .withColumn("run_clock", F.lit(clock))
        .withColumn("age_hours", hours_between("newest_landed_at", "run_clock"))
        .selectExpr(
            f"DATE '{clock.astimezone(UTC).date()}' AS run_date",
            "*",
            "(age_hours <= max_age_hours) IS TRUE AS is_fresh",
            "is_fresh AND files_landed > 0 AND files_refused = 0 AS passed",
        )
        .drop("null_values", "age_hours", "max_age_hours")
    )
    get_run_history(warehouse).merge(report, ["run_clock", "table_name"])
    mark_processed(warehouse, new_files, clock)
    return get_run_history(warehouse).read().filter(F.col("run_clock") == clock)


def land_nightly_increments(
    spark: SparkSession, location: str, clocks: Sequence[datetime] = NIGHTLY_CLOCKS
) -> DataFrame:
    """Replay the archived files as nightly incremental loads and return the run history."""
    warehouse = Warehouse.sandbox(spark, location)
    drop_dir = session_folder(spark) / "drop"
    for clock in FeedArchive(spark, location).drop_as_of(drop_dir, clocks):
        land_night(warehouse, str(drop_dir), clock)
    return get_run_history(warehouse).read().drop("run_clock")
