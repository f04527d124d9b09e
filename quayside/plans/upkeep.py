"""Table maintenance: compact all keyed tables and expire old versions."""

from __future__ import annotations

from datetime import datetime
from itertools import dropwhile

from quayside.plans.landing import REFUSED_LOADS
from quayside.schema import TABLES
from quayside.session import run_concurrently
from quayside.sources.files import StoragePath
from quayside.sources.keyed import snapshot_table_name
from quayside.sources.versions import VersionedFolder
from quayside.sources.warehouse import Warehouse
from quayside.streaming.events import REJECTED_DELIVERIES
from quayside.streaming.operations import (
    MATCHES,
    POSITIONS,
    SCAN_TOTALS,
    STREAMED_EVENTS,
)
from quayside.streaming.supplier_delivery import (
    DELIVERY_KPIS,
    RECEIPT_TOTALS,
    REJECTED_FILES,
)

_REFUSAL_LOGS = (REFUSED_LOADS, REJECTED_DELIVERIES, REJECTED_FILES)
_LIVE_TABLES = (
    STREAMED_EVENTS,
    SCAN_TOTALS,
    MATCHES,
    POSITIONS,
    RECEIPT_TOTALS,
    DELIVERY_KPIS,
)
_LAYERS = ("raw", "marts", "live", "quarantine", "preflight", "ops")


def compact_all_tables(warehouse: Warehouse) -> None:
    """Compact the raw tables, live tables and rejection logs. Safe while streams are running."""
    tables = [
        *map(warehouse.raw, TABLES),
        *map(warehouse.keyed, _REFUSAL_LOGS + _LIVE_TABLES),
    ]
    run_concurrently(warehouse.spark, [table.fold for table in tables])


def expire_versions(
    warehouse: Warehouse, superseded_before: datetime
) -> list[StoragePath]:
    """Expire versions superseded before the cutoff and return their paths.

    A version expires if it precedes a full snapshot published before ``superseded_before``, so no
    query started after that time can be reading it. This includes output from interrupted jobs.
    Expired snapshots are dropped from the catalog. Deleting the files is left to the caller, so
    an incorrect location or cutoff cannot cause data loss.
    """
    layers = [warehouse.root / layer for layer in _LAYERS]
    folders = [
        VersionedFolder(layer / name) for layer in layers for name in layer.names()
    ]
    expired_paths = [
        path
        for folder in folders
        for path in _find_superseded_versions(folder, superseded_before)
    ]
    for snapshot in (
        path for path in expired_paths if "-rows_" in str(path).rpartition("/")[2]
    ):
        warehouse.spark.sql(
            f"DROP TABLE IF EXISTS {snapshot_table_name(warehouse.schema('copies'), snapshot)}"
        )
    return expired_paths


def _find_superseded_versions(
    folder: VersionedFolder, cutoff: datetime
) -> list[StoragePath]:
    snapshots = (
        version for version in folder.published() if version.kind.startswith("rows")
    )
    oldest_retained = next(
        (
            snapshot
            for snapshot in snapshots
            if snapshot.published_at() < cutoff.timestamp()
        ),
        None,
    )
    retained_and_older = dropwhile(
        lambda version: version != oldest_retained, folder.versions()
    )
    return [version.path for version in retained_and_older][1:]
