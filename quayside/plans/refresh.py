"""End-to-end pipelines from feeds to marts, including the daily refresh with quality gates."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import suppress
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quayside.models.kpis import rank_suppliers
from quayside.models.lineage import ModelRegistry
from quayside.operators.counts import row_counts
from quayside.operators.frames import create_small_df
from quayside.period import LOAD_CLOCK
from quayside.plans.build import publish_marts
from quayside.plans.landing import TableHook, compact_raw_tables, land
from quayside.plans.landing_queries import archived_sources
from quayside.plans.nightly import IngestedFiles, land_new_files, mark_processed
from quayside.quality.gates import build_daily_gates
from quayside.quality.model_tests import run_model_tests
from quayside.quality.results import CheckResult, enforce, log_results
from quayside.schema import DOMAINS, TABLES, SourceTable
from quayside.session import run_concurrently
from quayside.sources.archive import FeedArchive
from quayside.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class StageResult(NamedTuple):
    name: str
    checks: list[CheckResult]

    @property
    def failures(self) -> int:
        return sum(not check.passed for check in self.checks)


class RunStoppedError(Exception):
    """A run was deliberately interrupted between table loads."""


def refresh(
    warehouse: Warehouse,
    drop: str,
    clock: datetime,
    strict: bool = False,
    before_table: TableHook | None = None,
    fold: bool = True,
    multiline: bool = False,
) -> list[StageResult]:
    """Land new files, compact raw tables, rebuild and test the marts, then run four quality gates.

    Compaction applies the day's patches, including streamed ones, so the build, its tests and
    downstream reports avoid merging on read. Pass ``fold=False`` to defer compaction.

    Every check is logged. If ``strict``, stages after the first failed stage are skipped. A failed
    check rolls nothing back, and the run still completes. An interrupted run can be retried and
    will process the same files.
    """
    new_files = land_new_files(warehouse, drop, clock, before_table, multiline)
    stages = []
    if fold:
        compact_raw_tables(warehouse)
    for stage in _run_stages(warehouse, new_files, clock, strict):
        log_results(stage.checks)
        stages.append(stage)
        if strict and stage.failures:
            break
    mark_processed(warehouse, new_files, clock)
    return stages


def require_passed(stages: Sequence[StageResult]) -> None:
    """Raise on the first failed check of a run."""
    enforce(check for stage in stages for check in stage.checks)


def _run_stages(
    warehouse: Warehouse, new_files: IngestedFiles, clock: datetime, sequential: bool
) -> Iterator[StageResult]:
    yield StageResult("land", _landing_checks(new_files))
    models = publish_marts(warehouse)
    stage_runners = {
        "model_tests": lambda: [
            outcome.as_check() for outcome in run_model_tests(models)
        ],
        **build_daily_gates(warehouse, clock),
    }
    # These stages are read-only, so they can run concurrently unless the run must fail fast.
    if sequential:
        results = (run_stage() for run_stage in stage_runners.values())
    else:
        results = run_concurrently(warehouse.spark, stage_runners.values())
    yield from map(StageResult, stage_runners, results)


def _landing_checks(new_files: IngestedFiles) -> list[CheckResult]:
    """Return one check per new file, plus a failed check for each table with no new file."""
    return [
        *[
            CheckResult(
                f"land {table} file {file_id}: {reason or 'landed'}", reason is None
            )
            for file_id, table, reason in new_files.outcomes
        ],
        *[
            CheckResult(
                f"land {load.table.raw_name}: {load.table.file_name} is missing", False
            )
            for load in new_files.loads
            if not load.had_file
        ],
    ]


def daily_gated_refresh(
    spark: SparkSession, location: str, clock: datetime = LOAD_CLOCK
) -> DataFrame:
    """Run the daily refresh and report check counts per stage, flagging the first failed stage."""
    warehouse = Warehouse.sandbox(spark, location, in_catalog=True)
    stages = refresh(warehouse, FeedArchive(spark, location).restore_drop(), clock)
    first_failed = next((stage for stage in stages if stage.failures), None)
    return create_small_df(
        spark,
        [
            (
                stage_no,
                stage.name,
                len(stage.checks),
                stage.failures,
                stage is first_failed,
            )
            for stage_no, stage in enumerate(stages, 1)
        ],
        "stage_no int, stage string, checks_run bigint, checks_failed bigint, fails_run boolean",
    )


def daily_refresh_restart(
    spark: SparkSession,
    location: str,
    clock: datetime = LOAD_CLOCK,
    landed_before_stop: Sequence[SourceTable] = DOMAINS["reference"],
) -> DataFrame:
    """Test recovery: interrupt the daily refresh mid-landing, retry, and return inventory KPIs."""
    drop_dir = FeedArchive(spark, location).restore_drop()
    warehouse = Warehouse.sandbox(spark, location, in_catalog=True)

    def inject_failure(table: SourceTable) -> None:
        if table not in landed_before_stop:
            raise RunStoppedError(f"stopped before {table.raw_name}")

    with suppress(RunStoppedError):
        refresh(warehouse, drop_dir, clock, before_table=inject_failure)

    # Reopen the warehouse so the retry uses only on-disk state, as a new process would.
    retry_warehouse = Warehouse(
        spark, warehouse.root, warehouse.origin, warehouse.schema_prefix
    )
    raw_counts = row_counts(
        {table.raw_name: retry_warehouse.read_raw(table) for table in TABLES}, "name"
    )
    log.info("rows readable after the stop: %s", dict(raw_counts.collect()))
    refresh(retry_warehouse, drop_dir, clock)
    return retry_warehouse.mart("kpi_sku_inventory").read()


def land_build_and_rank(
    spark: SparkSession, location: str, clock: datetime = LOAD_CLOCK
) -> DataFrame:
    """Land all three feeds, rebuild the marts, and return ranked suppliers with previous scores."""
    warehouse = Warehouse.sandbox(spark, location, in_catalog=True)
    land(warehouse, archived_sources(spark, location), clock)
    scorecard = publish_marts(warehouse)["kpi_supplier_scorecard"].select(
        "supplier_id",
        "supplier_name",
        "promised_lead_time_days",
        "otd_rate",
        "fill_rate",
        "defect_ppm",
        "composite_score",
    )
    previous_scores = ModelRegistry.at(spark, location)[
        "kpi_supplier_scorecard"
    ].selectExpr("supplier_id", "composite_score AS previous_score")
    return rank_suppliers(scorecard).join(previous_scores, "supplier_id", "left")
