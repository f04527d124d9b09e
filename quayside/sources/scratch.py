"""Working storage in the shared folder named by ``spark.checkpoint.dir``.

Whatever is kept there survives the loss of an executor.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quayside.sources.files import ManagedFolder, StoragePath


def get_checkpoint_dir(spark: SparkSession) -> StoragePath:
    """Return the session's checkpoint folder, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="quayside-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return StoragePath(spark, checkpoint_dir)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def session_folder(spark: SparkSession) -> ManagedFolder:
    """Create a folder that is kept until the application exits, as results may be read lazily."""
    folder = _create_scratch_dir(spark)
    folder.remove_on_exit()
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[StoragePath]:
    """Yield a new folder and remove it on exit, so that long-running streams do not leak storage."""
    folder = _create_scratch_dir(spark)
    try:
        yield folder
    finally:
        folder.remove()


def materialize(
    rows: DataFrame, path: StoragePath, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet and read them back, enabling pruning and size estimates."""
    rows.write.parquet(str(path), compression=compression)
    return path.spark.read.schema(rows.schema).parquet(path.pattern)


def _create_scratch_dir(spark: SparkSession) -> ManagedFolder:
    return ManagedFolder(get_checkpoint_dir(spark), f"quayside-{uuid4().hex}")
