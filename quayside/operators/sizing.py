"""Choose join strategies and task counts from the size of a DataFrame's input files.

Spark bases both on compressed size. A row of IDs and dates takes about 5 bytes in Parquet but 100 or
more in memory, so Spark may broadcast millions of rows or sort them in a single task. These choices
only affect performance, and small inputs use Spark's defaults.
"""

from __future__ import annotations

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from quayside.sources.files import StoragePath

# On-disk size limits for a broadcast, a per-task sort and a per-task hash table, respectively.
BROADCAST_BYTES = 1 << 20
TASK_BYTES = 2 << 20
HASH_BYTES = 4 << 20

_MAX_TASKS = 50_000
_FILE_SAMPLE_SIZE = 64


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's input files, estimated by sampling if there are many."""
    files = sorted(df.inputFiles())
    if not files:
        return 0
    sampled_files = files[:: math.ceil(len(files) / _FILE_SAMPLE_SIZE)]
    sampled_bytes = sum(
        StoragePath(df.sparkSession, unquote(file)).size() for file in sampled_files
    )
    return sampled_bytes * len(files) // len(sampled_files)


def estimate_task_count(spark: SparkSession, size: float) -> int | None:
    """Return the task count for ``size`` input bytes, or ``None`` if default parallelism is enough."""
    tasks = min(math.ceil(size / TASK_BYTES), _MAX_TASKS)
    return tasks if tasks > _default_task_count(spark) else None


def repartition_by_size(
    df: DataFrame, *by: str, in_memory_fraction: float = 1
) -> DataFrame:
    """Repartition for a window or aggregation, scaling the partition count with input file size.

    ``in_memory_fraction`` is the approximate fraction of the input that the step holds in memory.
    """
    tasks = estimate_task_count(
        df.sparkSession, estimate_input_bytes(df) * in_memory_fraction
    )
    return df.repartition(tasks, *by) if tasks else df


def choose_join_hint(
    spark: SparkSession, size: int, tasks: int | None = None
) -> str | None:
    """Return the join hint for an input of ``size`` bytes, or ``None`` if it is safe to broadcast."""
    if size <= BROADCAST_BYTES:
        return None
    return (
        "SHUFFLE_HASH"
        if size <= (tasks or _default_task_count(spark)) * HASH_BYTES
        else "MERGE"
    )


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint the right side of a join so that it is broadcast only if its input files are small."""
    hint = choose_join_hint(df.sparkSession, estimate_input_bytes(df))
    return df.hint(hint) if hint else df


def _default_task_count(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(shuffle_partitions, spark.sparkContext.defaultParallelism)
