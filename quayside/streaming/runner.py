"""Base classes for streaming jobs that watch a directory and resume from checkpoints.

State is kept in warehouse tables rather than Spark's state store. Corrections can arrive months
late, so a watermark would drop them, and without one the state store would grow unbounded. Each
batch is idempotent, which turns Spark's at-least-once delivery into exactly-once results.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader

from quayside.sources.archive import FeedArchive
from quayside.sources.files import StoragePath
from quayside.sources.scratch import session_folder, temporary_folder
from quayside.sources.warehouse import Warehouse
from quayside.sources.webhooks import DELIVERY_SCHEMA, detect_inbox_format

# A backfill replays the archive in this many batches, restarting the query between them.
BACKFILL_BATCHES = 3

# How often a running job polls its other inputs while no new files arrive.
IDLE_CHECK_SECONDS = 30


class MicroBatch(NamedTuple):
    """A batch's rows, a unique label that is stable across retries, and a working directory."""

    rows: DataFrame
    label: str
    work: StoragePath


class FolderStream(ABC):
    """A streaming job that processes new files under a directory in micro-batches."""

    name: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self._busy = Lock()
        self._query_id = ""

    @abstractmethod
    def read(self, reader: DataStreamReader, folder: StoragePath) -> DataFrame:
        """Return a streaming DataFrame over the files in ``folder``."""

    @abstractmethod
    def handle(self, batch: MicroBatch) -> None:
        """Process a micro-batch. Implementations must be idempotent."""

    def catch_up(self) -> None:
        """Apply changes from inputs other than the watched directory. Called between batches."""

    def run(
        self,
        folder: str | StoragePath,
        interval: str | None = None,
        progress: str = "main",
        max_files: int = 10_000,
    ) -> None:
        """Process files added since the last run and stop, or trigger every ``interval`` if set.

        ``progress`` names the checkpoint. A new name replays the directory from the first file.
        """
        folder = StoragePath(self.spark, folder)
        # By default, Spark ignores files more than a week older than the newest file.
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFilesPerTrigger=max_files, maxFileAge="36500d"
        )
        checkpoint_dir = self.warehouse.root / "progress" / self.name / progress
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.read(reader, folder).writeStream.foreachBatch(self._on_batch)
        with self._busy:
            query = writer.trigger(**trigger).start(
                checkpointLocation=str(checkpoint_dir)
            )
            # The query ID is stored in the checkpoint, so labels stay unique when batch IDs reset.
            self._query_id = query.id.replace("-", "")
        try:
            terminated = False
            while not terminated:
                terminated = query.awaitTermination(IDLE_CHECK_SECONDS)
                with self._busy:
                    self.catch_up()
        finally:
            query.stop()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._busy, temporary_folder(self.spark) as work_dir:
            self.handle(
                MicroBatch(batch_df, f"{self._query_id}batch{batch_id}", work_dir)
            )


class WebhookStream(FolderStream):
    """A streaming job that consumes deliveries from the webhook inbox."""

    def read(self, reader: DataStreamReader, folder: StoragePath) -> DataFrame:
        return reader.load(folder.pattern, detect_inbox_format(folder), DELIVERY_SCHEMA)

    def backfill(
        self, location: str, num_batches: int = BACKFILL_BATCHES
    ) -> StoragePath:
        """Stream the deliveries archived at ``location`` and return the populated inbox's path."""
        inbox = session_folder(self.spark) / "inbox.parquet"
        for _ in FeedArchive(self.spark, location).replay_deliveries(
            inbox, num_batches
        ):
            self.run(inbox)
        return inbox
