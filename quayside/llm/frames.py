"""Helpers for materializing narrow DataFrames to shared storage and joining them to documents."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources.files import StoragePath
from quayside.sources.scratch import materialize, session_folder

# Up to this row count, a hash table of a few fixed-width columns stays under 100 MB.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 << 20
MAX_COPIES_PER_CHUNK = 1024

_MATERIALIZE_CONF = {
    # By default, shuffle files are only removed on GC, so they would accumulate across steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: each is held off-heap and then copied several times in Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def store(df: DataFrame, folder: StoragePath | None = None) -> DataFrame:
    """Materialize ``df`` to Parquet so it is computed once and survives executor loss.

    Files are written under ``folder`` if given; otherwise they are kept until the application ends.
    """
    with unless_chosen(df.sparkSession, _MATERIALIZE_CONF):
        return materialize(
            df, (folder or session_folder(df.sparkSession)) / uuid4().hex
        )


@contextmanager
def unless_chosen(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping any config key already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is within the row limit.

    If it has variable-width columns, such as string ids, it must also be within the byte limit.
    """
    is_small = stored.count() <= BROADCAST_ROWS
    if is_small and re.search("string|binary|array|map", stored.schema.simpleString()):
        total_bytes = F.sum(F.octet_length(F.struct("*").cast("string")))
        is_small = (stored.agg(total_bytes).first()[0] or 0) <= BROADCAST_BYTES
    return F.broadcast(stored) if is_small else stored


def repartition_copies(df: DataFrame, *by: Column | str) -> DataFrame:
    """Split each row's ``copies`` into bounded chunks, then repartition on ``by`` and chunk index.

    This avoids skew in ``replicate_rows`` by spreading a frequent row's copies across many tasks.
    """
    chunk_index = F.expr(
        f"explode(sequence(0L, (copies - 1) div {MAX_COPIES_PER_CHUNK}))"
    )
    chunk_size = F.expr(
        f"least(copies - portion * {MAX_COPIES_PER_CHUNK}, {MAX_COPIES_PER_CHUNK})"
    )
    chunks = df.withColumn("portion", chunk_index).withColumn("copies", chunk_size)
    # The rows are exploded next, so set an explicit partition count to prevent AQE coalescing.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return chunks.repartition(num_partitions, *by, "portion").drop("portion")


def replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and drop the ``copies`` column."""
    return df.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop(
        "copies"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing = {column.lower() for column in df.columns}
    while name.lower() in existing:
        name += "_"
    return name


def identity(id_col: str, text_col: str) -> Column:
    """Build a compact document key (id and text hash) that works for null or duplicate ids."""
    fields = F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash")
    return F.struct(*fields).alias("identity")


def join_on_identity(
    docs: DataFrame, stored: DataFrame, id_col: str, text_col: str, how: str
) -> DataFrame:
    """Join on ``identity``, broadcasting ``stored`` if small to avoid shuffling document text."""
    key_col = unique_column_name(docs, "_identity")
    lookup = broadcast_if_small(stored.withColumnRenamed("identity", key_col))
    doc_key = F.struct(
        docs[id_col].alias("doc_id"), F.xxhash64(docs[text_col]).alias("text_hash")
    )
    return docs.join(lookup, doc_key == F.col(key_col), how).drop(key_col)
