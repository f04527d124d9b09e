"""Command-line interface. Batch commands exit with status 1 on rejected data or a failed check."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession

from quayside.period import HORIZON, Horizon
from quayside.plans.build import publish_marts
from quayside.plans.export import export_tables, restore_tables
from quayside.plans.incremental import update_marts
from quayside.plans.landing import (
    LandingError,
    FeedSources,
    compact_raw_tables,
    land,
    require_complete,
)
from quayside.plans.monthly_merge import merge_monthly_mart
from quayside.plans.nightly import land_night
from quayside.plans.preview import preflight
from quayside.plans.quarantine import build_from_valid_rows
from quayside.plans.refresh import refresh, require_passed
from quayside.plans.upkeep import expire_versions, compact_all_tables
from quayside.quality.gates import build_daily_gates
from quayside.quality.model_tests import run_model_tests
from quayside.quality.results import (
    CheckResult,
    DataQualityError,
    enforce,
    log_results,
    results_of,
)
from quayside.reports import discover_queries
from quayside.schema import DOMAINS, TABLES
from quayside.session import create_session
from quayside.sources.tables import MissingTableError
from quayside.sources.warehouse import Warehouse
from quayside.streaming.events import EventIngestionStream
from quayside.streaming.feed_monitor import FeedHealth, FeedSessions
from quayside.streaming.operations import LiveOperations
from quayside.streaming.supplier_delivery import SupplierDeliveryStream

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = spark or create_session()
    try:
        args.run(
            Warehouse(spark, args.warehouse, schema_prefix=args.schema_prefix), args
        )
    except (LandingError, DataQualityError, MissingTableError) as exc:
        log.error("%s failed: %s", args.command, exc)
        return 1
    return 0


def _land(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Upsert a CSV drop, catalog pages and webhook deliveries into the raw tables."""
    loads = land(
        warehouse, _sources(args), _now(args), DOMAINS.get(args.domain, TABLES)
    )
    for load in loads if args.count_new else ():
        log.info("%s: %d new keys", load.table.raw_name, load.keys_inserted)
    require_complete(loads, expect_files=args.domain is not None)


def _nightly(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Ingest new files from the drop folder, and fail if a source is missing, rejected or stale."""
    report = land_night(warehouse, args.drop, _now(args), args.multiline)
    message = "{table_name}: {files_landed} landed, {files_refused} refused, fresh: {is_fresh}"
    _log_and_enforce(results_of(report, message, order="table_name"))


def _preflight(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Dry-run a load: report rejections, changes and failures without modifying the warehouse."""
    reports = Warehouse(warehouse.spark, args.reports)
    tables = DOMAINS.get(args.domain, TABLES)
    summary = preflight(warehouse, _sources(args), reports, _now(args), tables)
    message = (
        "{table_name}: {loads_refused} loads refused, {files_failing_audit} files with bad keys, "
        "orphans {orphans_before} -> {orphans_after}, "
        "unreadable values {unreadable_before} -> {unreadable_after}"
    )
    _log_and_enforce(results_of(summary, message, order="table_name"))


def _build(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Publish the staging views, rebuild the marts and run the model tests."""
    test_results = run_model_tests(publish_marts(warehouse, args.strict))
    _log_and_enforce([result.as_check() for result in test_results])


def _quarantine(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Quarantine invalid raw rows, rebuild the marts from valid rows and run the model tests."""
    enforce(build_from_valid_rows(warehouse).checks)


def _check(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run the four quality gates against the current state of the warehouse."""
    for run_gate in build_daily_gates(warehouse, _now(args)).values():
        _log_and_enforce(run_gate())


def _update(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rebuild and test only the marts whose raw tables were written to since the last build."""
    result = update_marts(warehouse, args.strict)
    log.info("rebuilt: %s", ", ".join(result.rebuilt) or "nothing")
    enforce(result.checks)


def _compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Compact the raw and live tables by merging in their pending patches."""
    if args.domain:
        compact_raw_tables(warehouse, DOMAINS[args.domain])
    else:
        compact_all_tables(warehouse)


def _expire(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Expire superseded table versions past the retention period, and print their folders."""
    for folder in expire_versions(warehouse, _now(args) - timedelta(days=args.days)):
        print(folder)


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run the daily pipeline: ingest new files, compact, build, test and run the quality gates."""
    options = {"fold": not args.no_fold, "multiline": args.multiline}
    require_passed(refresh(warehouse, args.drop, _now(args), args.strict, **options))


def _restate(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Update the monthly supplier mart, and print restated row counts by month and change type."""
    changes = merge_monthly_mart(warehouse)
    counts = (
        changes.groupBy("month", "change_type").count().orderBy("month", "change_type")
    )
    for row in counts.toLocalIterator():
        print(*row, sep="\t")


def _export(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Export the staged source tables as CSV, and print the output folder."""
    print(export_tables(warehouse, args.to))


def _restore(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load a CSV export, which may contain multiline records, into the raw tables."""
    restore_tables(warehouse, args.export, _now(args))


def _stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a streaming job on a folder, resuming from its checkpoint."""

    def clock() -> datetime:
        return _now(args)

    _STREAMING_JOBS[args.job](warehouse, clock).run(
        args.folder, args.every, args.progress
    )


def _report(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a query and show its result. The warehouse is modified only with --publish."""
    query = discover_queries()[args.query]
    query_params = inspect.signature(query).parameters
    cli_options = {
        "clock": _now(args),
        "into": warehouse if args.publish else None,
        "horizon": Horizon(args.start, args.end),
        "as_of": args.end,
        "due_before": args.end,
        "cutoff": args.cutoff,
    }
    options = {
        name: value
        for name, value in cli_options.items()
        if value and name in query_params
    }
    result = query(warehouse.spark, args.warehouse, **options)
    if args.publish and "into" not in options:
        result = warehouse.mart(args.query).replace(result)
    result.show(args.show, truncate=False)


_STREAMING_JOBS = {
    "events": EventIngestionStream,
    "operations": LiveOperations,
    "feed-health": lambda warehouse, _: FeedHealth(warehouse),
    "feed-sessions": lambda warehouse, _: FeedSessions(warehouse),
    "supplier-delivery": SupplierDeliveryStream,
}


def _log_and_enforce(checks: Sequence[CheckResult]) -> None:
    log_results(checks)
    enforce(checks)


def _sources(args: argparse.Namespace) -> FeedSources:
    return FeedSources(args.drop, args.catalog, args.webhooks, args.multiline)


def _now(args: argparse.Namespace) -> datetime:
    return args.clock or datetime.now(UTC)


def _timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quayside", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        sub.add_argument(
            "--warehouse", required=True, help="the warehouse's root folder"
        )
        sub.add_argument(
            "--schema-prefix", default="", help="prefix of the catalog schemas"
        )
        sub.add_argument(
            "--clock", type=_timestamp, help="the run's time in UTC; default: now"
        )
        return sub

    def add_csv_command(
        name: str, handler, required: bool = True
    ) -> argparse.ArgumentParser:
        sub = add_command(name, handler)
        sub.add_argument("--drop", required=required, help="a folder of CSV files")
        sub.add_argument(
            "--multiline", action="store_true", help="quoted fields may span lines"
        )
        return sub

    def add_feed_command(name: str, handler) -> argparse.ArgumentParser:
        sub = add_csv_command(name, handler, required=False)
        sub.add_argument(
            "--catalog", help="a folder of JSON pages, or a .jsonl or .parquet log"
        )
        sub.add_argument("--webhooks", help="an inbox of JSON lines, or a .parquet log")
        return sub

    sub = add_feed_command("land", _land)
    sub.add_argument(
        "--domain", choices=DOMAINS, help="land only these tables; expect all files"
    )
    sub.add_argument(
        "--count-new", action="store_true", help="read stored keys to count new ones"
    )

    sub = add_feed_command("preflight", _preflight)
    sub.add_argument("--domain", choices=DOMAINS, help="try only these tables")
    sub.add_argument(
        "--reports", required=True, help="the folder that keeps the full reports"
    )

    add_csv_command("nightly", _nightly)

    for sub in (add_command("build", _build), add_command("update", _update)):
        sub.add_argument(
            "--strict", action="store_true", help="stop at an unreadable value"
        )

    add_command("quarantine", _quarantine)

    add_command("check", _check)

    sub = add_command("fold", _compact)
    sub.add_argument("--domain", choices=DOMAINS, help="fold only these raw tables")

    sub = add_command("expire", _expire)
    sub.add_argument(
        "--days", type=float, default=7, help="longer than any query runs; default: 7"
    )

    sub = add_csv_command("refresh", _refresh)
    sub.add_argument(
        "--strict", action="store_true", help="run no stage after a failed one"
    )
    sub.add_argument(
        "--no-fold", action="store_true", help="leave the landed patches pending"
    )

    add_command("restate", _restate)

    sub = add_command("export", _export)
    sub.add_argument("--to", required=True, help="the folder that keeps the exports")

    sub = add_command("restore", _restore)
    sub.add_argument(
        "--export", required=True, help="an export, or the folder that keeps them"
    )

    sub = add_command("stream", _stream)
    sub.add_argument("job", choices=_STREAMING_JOBS)
    sub.add_argument(
        "--folder", required=True, help="the webhook inbox or CSV drop to watch"
    )
    sub.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    sub.add_argument(
        "--progress", default="main", help="a new name replays the whole folder"
    )

    sub = add_command("report", _report)
    sub.add_argument(
        "query", choices=sorted(discover_queries()), metavar="QUERY", help="%(choices)s"
    )
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    sub.add_argument(
        "--start", default=HORIZON.start, help="the period's first day", **date_kwargs
    )
    sub.add_argument(
        "--end", default=HORIZON.end, help="the day after the period", **date_kwargs
    )
    sub.add_argument(
        "--cutoff", help="the day on which a model's training data ends", **date_kwargs
    )
    sub.add_argument(
        "--publish", action="store_true", help="store the result as a mart"
    )
    sub.add_argument("--show", type=int, default=20, help="how many rows to print")
    return parser
