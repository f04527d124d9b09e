"""Restore and replay feeds archived as Parquet tables alongside the raw extracts.

An archive contains ``csv_drop_lines`` (one row per line of each CSV file), ``catalog_pages`` and
``webhook_deliveries``. Restoring them to files lets backfills use the same code path as live data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.sizing import with_join_hint
from quayside.schema import TABLES, SourceTable
from quayside.sources.catalog import read_pages
from quayside.sources.files import StoragePath
from quayside.sources.scratch import session_folder
from quayside.sources.webhooks import read_deliveries

_LINE_SCHEMA = "file_id bigint, line_no bigint, file_name string, dropped_at timestamp, line_text string"
_FILE_KEY = ["file_id", "file_name"]
_LINES_PER_RANGE = 100_000


class FeedArchive:
    """The archived feeds at ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._root = StoragePath(spark, location)
        self.catalog = str(self._root / "catalog_pages.parquet")
        self.webhooks = str(self._root / "webhook_deliveries.parquet")

    def restore_catalog(self) -> str:
        """Write the catalog pages to a new directory as a JSON Lines log."""
        return self._as_json_lines(
            read_pages(self._spark, self.catalog), "catalog.jsonl"
        )

    def restore_webhooks(self) -> str:
        """Write the webhook deliveries to a new inbox directory as JSON Lines."""
        return self._as_json_lines(read_deliveries(self._spark, self.webhooks), "inbox")

    def restore_drop(self, tables: Sequence[SourceTable] = TABLES) -> str:
        """Restore the CSV files for ``tables`` to a new drop directory, splitting large files.

        Lines missing from the archive are written as empty lines to preserve line numbers.
        """
        lines_df = self._lines(tables).drop("dropped_at")
        output_dir = str(session_folder(self._spark) / "drop")
        (
            lines_df.unionByName(_generate_missing_lines(lines_df))
            .repartitionByRange(_writer_task_count(lines_df), "file_id", "line_no")
            .sortWithinPartitions("file_id", "file_name", "line_no")
            .drop("line_no")
            .write.option("maxRecordsPerFile", 0)
            .partitionBy("file_id", "file_name")
            .text(output_dir, compression="none", lineSep="\r\n")
        )
        return output_dir

    def replay_drop(
        self, drop_dir: StoragePath, tables: Sequence[SourceTable], waves: int
    ) -> Iterator[None]:
        """Replay the archived files into ``drop_dir`` in order, one batch per iteration."""
        staging_dir = StoragePath(self._spark, self.restore_drop(tables))
        return _publish_in_batches(staging_dir, drop_dir, waves)

    def drop_as_of(
        self, drop_dir: StoragePath, cutoffs: Sequence[datetime]
    ) -> Iterator[datetime]:
        """Yield each cutoff after moving the files fully delivered by then into ``drop_dir``.

        ``cutoffs`` must be in ascending order.
        """
        staging_dir = StoragePath(self._spark, self.restore_drop())
        completed_at = F.max(F.unix_micros("dropped_at"))
        pending_files = (
            self._lines(TABLES).groupBy(_FILE_KEY).agg(completed_at).collect()
        )
        drop_dir.make_folder()
        for cutoff in cutoffs:
            cutoff_us = round(cutoff.timestamp() * 1e6)
            for file_id, file_name, _ in (
                file for file in pending_files if file[2] <= cutoff_us
            ):
                id_dir, file = f"file_id={file_id}", f"file_name={file_name}"
                (drop_dir / id_dir).make_folder()
                (staging_dir / id_dir / file).move_to(drop_dir / id_dir / file)
            pending_files = [file for file in pending_files if file[2] > cutoff_us]
            yield cutoff

    def replay_deliveries(self, inbox_dir: StoragePath, waves: int) -> Iterator[None]:
        """Replay deliveries into ``inbox_dir`` as Parquet in log order, one batch per iteration."""
        log_df = read_deliveries(self._spark, self.webhooks).withColumn(
            "place", F.monotonically_increasing_id()
        )
        bounds = log_df.approxQuantile(
            "place", [batch / waves for batch in range(1, waves)], 0.01
        )
        batch = " + ".join(["0", *[f"int(place > {int(bound)})" for bound in bounds]])
        staging_dir = session_folder(self._spark) / "deliveries"
        batched_df = log_df.repartition(_writer_task_count(log_df), "place").withColumn(
            "wave", F.expr(batch)
        )
        batched_df.drop("place").write.parquet(str(staging_dir), partitionBy="wave")
        return _publish_in_batches(staging_dir, inbox_dir, waves)

    def _as_json_lines(self, df: DataFrame, name: str) -> str:
        output_dir = str(session_folder(self._spark) / name)
        df.write.json(output_dir)
        return output_dir

    def _lines(self, tables: Sequence[SourceTable]) -> DataFrame:
        archive_path = self._root / "csv_drop_lines.parquet"
        lines_df = self._spark.read.schema(_LINE_SCHEMA).parquet(archive_path.pattern)
        return lines_df.filter(
            F.col("file_name").isin([table.file_name for table in tables])
        )


def _generate_missing_lines(lines_df: DataFrame) -> DataFrame:
    """Generate an empty line for each missing line number before a file's last line."""
    range_end_sql = f"least(start + {_LINES_PER_RANGE - 1}, last)"
    incomplete_df = (
        lines_df.groupBy(_FILE_KEY)
        .agg(F.max("line_no").alias("last"), F.count("*").alias("present"))
        .filter("last > present")
    )
    if incomplete_df.isEmpty():
        return lines_df.limit(0)
    return (
        incomplete_df.selectExpr(
            "*", f"explode(sequence(1, last, {_LINES_PER_RANGE})) AS start"
        )
        .selectExpr(*_FILE_KEY, f"explode(sequence(start, {range_end_sql})) AS line_no")
        .join(with_join_hint(lines_df), [*_FILE_KEY, "line_no"], "left_anti")
        .withColumn("line_text", F.lit(""))
    )


def _writer_task_count(df: DataFrame) -> int:
    """Return the write task count: one per input partition, but enough to use every core."""
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )


def _publish_in_batches(
    staging_dir: StoragePath, target_dir: StoragePath, waves: int
) -> Iterator[None]:
    """Move numbered partitions to ``target_dir`` in ``waves`` batches, yielding after each.

    Whole directories are moved so that readers never see a partially written partition.
    """
    target_dir.make_folder()
    partitions = [name for name in staging_dir.names() if "=" in name]
    partitions.sort(key=lambda name: int(name.partition("=")[2]))
    for batch in range(waves):
        start, end = (len(partitions) * index // waves for index in (batch, batch + 1))
        for name in partitions[start:end]:
            (staging_dir / name).move_to(target_dir / name)
        yield
