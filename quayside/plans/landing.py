"""Land feeds by upserting them into the raw tables.

Feeds are applied in order: CSV drop, catalog, webhooks. Later feeds take precedence for the columns
they supply. Each table's records are merged into patches and appended without reading the table.
Landing is idempotent, so an interrupted run is safe to retry.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside.operators import upsert
from quayside.operators.frames import union_all
from quayside.schema import TABLES, SourceTable
from quayside.session import run_concurrently
from quayside.sources import catalog, csv_drop, webhooks
from quayside.sources.feed import Feed, LoadCounts, refusals
from quayside.sources.files import StoragePath
from quayside.sources.frame_feed import build_dataframe_feed
from quayside.sources.keyed import KeyedTable
from quayside.sources.scratch import temporary_folder
from quayside.sources.warehouse import KeyedTableSpec, Warehouse

log = logging.getLogger(__name__)

TableHook = Callable[[SourceTable], None]

REFUSED_LOADS = KeyedTableSpec(
    "ops",
    "landing_refusals",
    upsert.row_upsert_rule(
        {
            "feed": "string",
            "load_id": "bigint",
            "table_name": "string",
            "reason": "string",
        },
        key=("feed", "load_id", "table_name"),
    ),
)

# Approximate Parquet row size. Used to size buckets on an initial load, when no files exist yet.
_ROW_BYTES = 16


class LandingError(Exception):
    """Loads were rejected or expected files were missing. All other data has landed."""


class FeedSources(NamedTuple):
    """Feed locations. Omitted feeds are skipped.

    The CSV drop is parsed as one record per line unless ``multiline`` is set, as it is for exports.
    """

    drop: str | None = None
    catalog: str | None = None
    webhooks: str | None = None
    multiline: bool = False


@dataclass(frozen=True)
class TableLoadResult:
    """Load metrics for a single table."""

    table: SourceTable
    tallies: Mapping[str, LoadCounts]
    keys_written: int = 0
    find_new_keys: Callable[[], DataFrame] | None = None

    @cached_property
    def keys_inserted(self) -> int:
        """Number of keys that did not exist before the load, computed lazily."""
        return self.find_new_keys().count() if self.find_new_keys else self.keys_written

    def tally(self, feed_name: str) -> LoadCounts:
        return self.tallies.get(feed_name, LoadCounts())

    @property
    def had_file(self) -> bool:
        return self.tally(csv_drop.FEED_NAME) != LoadCounts()

    def refusal_messages(self) -> list[str]:
        return [
            f"{counts.loads_refused} {feed_name} loads for {self.table.raw_name} were refused"
            for feed_name, counts in self.tallies.items()
            if counts.loads_refused
        ]


def create_raw_tables(
    warehouse: Warehouse, tables: Sequence[SourceTable] = TABLES
) -> None:
    """Create any missing raw tables, leaving existing tables unchanged."""
    run_concurrently(warehouse.spark, [warehouse.raw(table).create for table in tables])


def compact_raw_tables(
    warehouse: Warehouse, tables: Sequence[SourceTable] = TABLES
) -> None:
    """Rewrite the raw tables with pending patches applied to avoid merging on read."""
    run_concurrently(warehouse.spark, [warehouse.raw(table).fold for table in tables])


def get_refusal_log(warehouse: Warehouse) -> KeyedTable:
    """Return the table of rejected loads and their rejection reasons."""
    return warehouse.keyed(REFUSED_LOADS)


def land(
    warehouse: Warehouse,
    sources: FeedSources,
    clock: datetime,
    tables: Sequence[SourceTable] = TABLES,
    few_repeats: bool = False,
) -> list[TableLoadResult]:
    """Read, validate and land the feeds, using ``clock`` as the load timestamp.

    ``few_repeats`` hints that duplicate keys are rare, as in exports. It only affects performance.
    """
    with temporary_folder(warehouse.spark) as work_dir:
        feeds = read_feeds(warehouse.spark, sources, work_dir, tables)
        return land_feeds(warehouse, feeds, clock, tables, few_repeats=few_repeats)


def land_dataframe(
    warehouse: Warehouse,
    table: SourceTable,
    df: DataFrame,
    sequence_col: str,
    clock: datetime,
) -> TableLoadResult:
    """Upsert a DataFrame into a raw table, applying rows in ``sequence_col`` order.

    ``df`` must contain the table's key and may contain any of its other columns. A null key or an
    unknown column raises an error and leaves the table unchanged.
    """
    with temporary_folder(warehouse.spark) as work_dir:
        loads = land_feeds(
            warehouse,
            [build_dataframe_feed(df, table, sequence_col, work_dir)],
            clock,
            [table],
        )
    require_complete(loads)
    return loads[0]


def read_feeds(
    spark: SparkSession,
    sources: FeedSources,
    work_dir: StoragePath,
    tables: Sequence[SourceTable] = TABLES,
) -> list[Feed]:
    """Parse and validate the feeds concurrently, and return them in the order they are applied."""

    def read_csv_feed() -> Feed:
        files = csv_drop.list_drop_files(spark, sources.drop, tables)
        return csv_drop.build_csv_feed(
            csv_drop.read_lines(files, work_dir, sources.multiline), work_dir
        )

    readers = [read_csv_feed] if sources.drop else []
    if sources.catalog:
        pages = catalog.read_pages(spark, sources.catalog)
        readers.append(partial(catalog.catalog_feed, pages, work_dir))
    if sources.webhooks:
        deliveries = webhooks.read_deliveries(spark, sources.webhooks)
        readers.append(partial(webhooks.webhook_feed, deliveries, work_dir))
    if not readers:
        raise LandingError("there is nothing to land: name at least one feed")
    return run_concurrently(spark, readers)


def land_feeds(
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    clock: datetime,
    tables: Sequence[SourceTable] = TABLES,
    before_table: TableHook | None = None,
    few_repeats: bool = False,
) -> list[TableLoadResult]:
    """Land validated feeds and log rejections. ``before_table`` may raise to abort a table load."""
    create_raw_tables(warehouse, tables)

    def land_table(table: SourceTable) -> TableLoadResult:
        if before_table:
            before_table(table)
        load = _land_table(warehouse, table, feeds, clock, few_repeats)
        log.info("%s: %d keys written", table.raw_name, load.keys_written)
        for message in load.refusal_messages():
            log.warning(message)
        return load

    def log_rejected_loads() -> None:
        rejected_loads = union_all(refusals(feed.name, feed.loads) for feed in feeds)
        get_refusal_log(warehouse).upsert(rejected_loads)

    jobs = [partial(land_table, table) for table in tables]
    return run_concurrently(warehouse.spark, [*jobs, log_rejected_loads])[:-1]


def require_complete(
    loads: Sequence[TableLoadResult], expect_files: bool = False
) -> None:
    """Raise if any load was rejected or, with ``expect_files``, a table had no CSV file."""
    errors = [message for load in loads for message in load.refusal_messages()]
    if expect_files:
        errors += [
            f"{load.table.file_name} is missing" for load in loads if not load.had_file
        ]
    if errors:
        raise LandingError("; ".join(errors))


def merge_feed_patches(
    feeds: Sequence[Feed],
    table: SourceTable,
    clock: datetime | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Merge a table's records from all feeds into one patch per key."""
    records = union_all(
        feed.records(table).withColumn("_feed_no", F.lit(feed_no))
        for feed_no, feed in enumerate(feeds)
        if table in feed.tallies
    )
    order_cols = "_feed_no", upsert.LOAD_ID, upsert.RECORD_NO
    return upsert.collapse_to_patches(records, table, clock, order_cols, num_partitions)


def _land_table(
    warehouse: Warehouse,
    table: SourceTable,
    feeds: Sequence[Feed],
    clock: datetime,
    few_repeats: bool,
) -> TableLoadResult:
    counts_by_feed = {
        feed.name: feed.tallies[table] for feed in feeds if table in feed.tallies
    }
    record_count = sum(counts.records for counts in counts_by_feed.values())
    if not record_count:
        return TableLoadResult(table, counts_by_feed)

    target = warehouse.raw(table)
    size_bytes = record_count * _ROW_BYTES
    patches = merge_feed_patches(
        feeds, table, clock, target.buckets_for(size_bytes) if few_repeats else None
    )
    previous_state = target.state()
    if not previous_state.label:
        # Write the initial load directly to buckets, since compaction would rewrite patches.
        initial_df = target.rule.apply(target.read().limit(0), patches)
        return TableLoadResult(
            table, counts_by_feed, target.replace(initial_df, size_bytes).count()
        )
    metrics = Observation()
    keys = target.upsert(patches.observe(metrics, F.count("*").alias("keys")))
    return TableLoadResult(
        table,
        counts_by_feed,
        metrics.get["keys"],
        partial(target.absent_keys, keys, previous_state),
    )
