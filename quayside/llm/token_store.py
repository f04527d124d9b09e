"""Store token ids in raw binary shards, with constant-time lookup by document key.

A store is a directory containing:

- ``shards/<n>.bin``: raw little-endian token ids, in ascending key order across the shards;
- ``index/<n>.mph``: a minimal perfect hash over one partition of the keys. It holds the pilots,
  followed by a key fingerprint and token location for each slot;
- ``keys``: the same locations by key, as Parquet, for listing the store or rebuilding the index;
- ``manifest.json``: the id dtype and sizes. Written last, so only a complete store can be opened.

A key's partition, bucket hash, slot hash and fingerprint come from the SHA-256 of its string form.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import perfect_hash
from quayside.llm.encoding import Encoder, shared_encoder
from quayside.llm.frames import replicate_rows, repartition_copies
from quayside.llm.perfect_hash import PILOT_DTYPE
from quayside.llm.task_files import create_file, new_output_folder, open_file
from quayside.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    sanitize_text,
    ship_library,
    text_slices,
)
from quayside.llm.words import sizes_to_offsets, utf8_bytes
from quayside.operators.joins import lookup_join
from quayside.sources.files import StoragePath

KEYS_PER_PART = 500_000
# Split shard reads into ranges of about a million ids to balance the load across tasks.
_OFFSET_RANGE_BITS = 20
_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("n_tokens", "<i8"), ("shard", "<i4")]
)
_HASHES_DTYPE = np.dtype(
    [("part", ">u8"), ("bucket", ">u8"), ("slot", ">u8"), ("fingerprint", ">u8")]
)
_LOCATION_SCHEMA = "shard int, offset long, n_tokens long"


def write_token_store(
    docs: DataFrame,
    location: str,
    tokenizer_file: str,
    end_id: int,
    key_col: str = "doc_id",
    text_col: str = "text",
    keys_per_part: int = KEYS_PER_PART,
) -> TokenStore:
    """Tokenize each text in full, append ``end_id``, and write the ids to a new directory.

    ``tokenizer_file`` is the driver-local path of a ``tokenizers`` definition. One shard is written
    per shuffle partition. A null or empty text is stored as just ``end_id``. Every row is written,
    with key ties broken by text prefix and then text hash. A lookup returns only the first row of
    a duplicate key, and null keys sort last and cannot be looked up; ``locate_all`` includes those
    rows too. Other columns are not read. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    id_type = "<u2" if max(Encoder(definition).largest_id, end_id) < 1 << 16 else "<u4"
    uri = new_output_folder(spark, location)

    df = docs.select(F.col(key_col).alias("key"), sanitize_text(text_col).alias("text"))
    sort_keys = (
        F.col("key").asc_nulls_last(),
        F.left("text", F.lit(32)),
        F.xxhash64("text"),
    )
    sorted_df = (
        # Salt with the source partition id so identical rows can spread across shards.
        df.withColumn("reader", F.spark_partition_id())
        .repartitionByRange(*sort_keys, "reader")
        .sortWithinPartitions(*sort_keys)
    )
    write = partial(
        _write_shard, uri, spark.sparkContext.broadcast(definition), id_type, end_id
    )
    map_batches(
        sorted_df, write, f"key {_key_type(df)}, {_LOCATION_SCHEMA}"
    ).write.parquet(f"{uri}/keys")

    locations = _read_key_locations(spark, uri)
    totals = locations.groupBy("shard").agg(F.sum("n_tokens"), F.count("key")).collect()
    sizes = {shard: n_tokens for shard, n_tokens, _ in totals}
    n_parts = max(
        math.ceil(sum(n_keys for *_, n_keys in totals) / keys_per_part), len(totals), 1
    )
    shard_sizes = [sizes.get(shard, 0) for shard in range(max(sizes, default=-1) + 1)]

    first_locations = locations.groupBy("key").agg(
        F.min(F.struct("shard", "offset", "n_tokens")).alias("at")
    )
    parts = (
        _with_hashes(first_locations.select("key", "at.*"), n_parts)
        .drop("key")
        .groupBy("part")
    )
    counts_df = parts.applyInArrow(
        lambda entries: _write_index_part(uri, entries), "part long, n long"
    )
    counts = dict(counts_df.collect())
    part_sizes = [counts.get(part, 0) for part in range(n_parts)]
    store = TokenStore(uri, id_type, end_id, shard_sizes, part_sizes)
    with create_file(f"{uri}/manifest.json") as file:
        file.write(
            json.dumps({k: v for k, v in asdict(store).items() if k != "uri"}).encode()
        )
    return store


@dataclass(frozen=True)
class TokenStore:
    """A token store reader. Use ``get`` for one key without Spark, or ``fetch`` for bulk reads."""

    uri: str
    id_type: str
    end_id: int
    shard_sizes: list[int]
    part_sizes: list[int]

    @classmethod
    def open(cls, uri: str) -> TokenStore:
        with open_file(f"{uri}/manifest.json") as file:
            return cls(uri, **json.loads(file.read()))

    def get(self, key: int | str) -> np.ndarray | None:
        """Return a document's token ids using three small reads, or None if the key is missing.

        The false positive probability for a missing key is 2 ** -64.
        """
        hashes = np.frombuffer(
            hashlib.sha256(str(key).encode()).digest(), _HASHES_DTYPE
        )
        part = (int(hashes["part"][0]) >> 32) % len(self.part_sizes)
        n_keys = self.part_sizes[part]
        if not n_keys:
            return None
        with open_file(_index_uri(self.uri, part)) as index:
            bucket = int(perfect_hash.bucket_indices(hashes["bucket"], n_keys)[0])
            pilot = _read_array(index, PILOT_DTYPE, bucket * PILOT_DTYPE.itemsize)
            slot_index = int(
                perfect_hash.slot_indices(hashes["slot"], pilot, n_keys)[0]
            )
            slot = _read_array(
                index,
                _SLOT_DTYPE,
                _slot_table_offset(n_keys) + slot_index * _SLOT_DTYPE.itemsize,
            )[0]
        if slot["fingerprint"] != hashes["fingerprint"][0]:
            return None
        with open_file(_shard_uri(self.uri, slot["shard"])) as shard:
            return self._read_ids(shard, int(slot["offset"]), int(slot["n_tokens"]))

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``key`` of every stored row."""
        return _read_key_locations(spark, self.uri).select("key")

    def locate(self, keys: DataFrame, key_col: str = "key") -> DataFrame:
        """Return ``key``, ``shard``, ``offset`` and ``n_tokens`` for each row with an indexed key.

        Rows are sorted in file order for sequential reads. A hot key is looked up once, and its
        rows are distributed across tasks.
        """
        matches = self._look_up(keys.select(F.col(key_col).alias("key")))
        return replicate_rows(
            repartition_copies(matches, *_offset_range_key()).sortWithinPartitions(
                "shard", "offset"
            )
        )

    def locate_all(self, spark: SparkSession) -> DataFrame:
        """Like ``locate``, but return every stored row exactly once.

        Each key's first row comes from the index. The remaining rows of duplicate keys, and rows
        with null keys, come from the ``keys`` dataset.
        """
        locations = _read_key_locations(spark, self.uri)
        location = F.struct("shard", "offset")
        first_locations = locations.groupBy("key").agg(
            F.min(location).alias("first"), F.count("*").alias("n")
        )
        duplicates = lookup_join(
            locations, first_locations.filter("n > 1"), "key", "inner"
        )
        unindexed = duplicates.filter(location != F.col("first")).select(
            locations.columns
        )
        indexed = self._look_up(locations.select("key")).drop("copies")
        located = indexed.union(unindexed).union(locations.filter("key IS NULL"))
        return located.repartition(*_offset_range_key()).sortWithinPartitions(
            "shard", "offset"
        )

    def fetch(self, keys: DataFrame, key_col: str = "key") -> DataFrame:
        """Like ``locate``, but add the token ``ids`` and their store-wide ``start`` offset."""
        located = self.locate(keys, key_col)
        schema = (
            f"key {_key_type(located)}, {_LOCATION_SCHEMA}, start long, ids array<int>"
        )
        return map_batches(located, self.read_located, schema)

    def read_located(self, batches: Batches) -> Batches:
        """Run the read step of ``fetch``, for Python code that consumes ids in the same task."""
        shard_starts = sizes_to_offsets(self.shard_sizes)
        for batch in batches:
            shards, offsets, sizes = (
                batch[name].to_numpy() for name in ("shard", "offset", "n_tokens")
            )
            slice_ids = np.cumsum(sizes) // SLICE_BYTES
            for (shard, _), run in groupby(
                range(len(batch)), lambda i: (shards[i], slice_ids[i])
            ):
                rows = list(run)
                with open_file(_shard_uri(self.uri, shard)) as file:
                    ids = [
                        self._read_ids(file, int(offsets[i]), int(sizes[i]))
                        for i in rows
                    ]
                values = np.concatenate(ids, dtype=np.int32, casting="unsafe")
                id_lists = pa.ListArray.from_arrays(
                    sizes_to_offsets(sizes[rows]).astype(np.int32), values
                )
                starts = pa.array(shard_starts[shard] + offsets[rows])
                yield batch.take(rows).append_column("start", starts).append_column(
                    "ids", id_lists
                )

    def _look_up(self, keys: DataFrame) -> DataFrame:
        """Return each distinct indexed key's location, and its count in ``keys`` as ``copies``."""
        ship_library(keys.sparkSession)

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _probe_index_part(self, batches)

        key_counts = keys.groupBy("key").agg(F.count("*").alias("copies"))
        parts = _with_hashes(key_counts, len(self.part_sizes)).groupBy("part")
        return parts.applyInArrow(
            probe, f"key {_key_type(keys)}, copies long, {_LOCATION_SCHEMA}"
        )

    def _read_ids(self, shard: pa.NativeFile, offset: int, count: int) -> np.ndarray:
        id_type = np.dtype(self.id_type)
        return _read_array(shard, id_type, offset * id_type.itemsize, count)


def _offset_range_key() -> tuple[Column, Column]:
    return F.col("shard"), F.shiftright("offset", _OFFSET_RANGE_BITS)


def _write_shard(
    uri: str, definition: Broadcast, id_type: str, end_id: int, batches: Batches
) -> Batches:
    """Write one sorted partition as a shard. Task retries write identical bytes."""
    first_batch = next(filter(len, batches), None)
    if first_batch is None:
        return
    encoder = shared_encoder(definition.value)
    shard = TaskContext.get().partitionId()
    n_written = 0
    with create_file(_shard_uri(uri, shard)) as file:
        for batch in chain([first_batch], batches):
            for rows in text_slices(batch["text"], 2 * SLICE_BYTES):
                ids = encoder.encode(batch["text"][rows].cast(pa.string()))
                file.write(
                    np.insert(ids.values.astype(id_type), ids.bounds[1:], end_id)
                )
                bounds = n_written + sizes_to_offsets(ids.sizes + 1)
                n_written = bounds[-1]
                locations = (
                    np.full(len(ids.sizes), shard, np.int32),
                    bounds[:-1],
                    np.diff(bounds),
                )
                names = ["key", "shard", "offset", "n_tokens"]
                yield pa.record_batch([batch["key"][rows], *locations], names)


def _write_index_part(uri: str, entries: pa.Table) -> pa.Table:
    hashes = _unpack_hashes(entries["hashes"].combine_chunks())
    n_keys = len(entries)
    pilots = perfect_hash.find_pilots(hashes["bucket"], hashes["slot"])
    slots = np.zeros(n_keys, _SLOT_DTYPE)
    slot_indices = _compute_slot_indices(hashes, pilots, n_keys)
    slots["fingerprint"][slot_indices] = hashes["fingerprint"]
    for name in ("shard", "offset", "n_tokens"):
        slots[name][slot_indices] = entries[name].to_numpy()
    part = entries["part"][0].as_py()
    with create_file(_index_uri(uri, part)) as file:
        file.write(pilots.tobytes() + slots.tobytes())
    return pa.table({"part": [part], "n": [n_keys]})


def _probe_index_part(store: TokenStore, batches: Batches) -> Batches:
    first_batch = next(batches)
    part = first_batch["part"][0].as_py()
    n_keys = store.part_sizes[part]
    if not n_keys:
        return
    with open_file(_index_uri(store.uri, part)) as index:
        pilots = _read_array(index, PILOT_DTYPE, 0, perfect_hash.bucket_count(n_keys))
        slots = _read_array(index, _SLOT_DTYPE, _slot_table_offset(n_keys), n_keys)
    for batch in chain([first_batch], batches):
        hashes = _unpack_hashes(batch["hashes"])
        candidates = slots[_compute_slot_indices(hashes, pilots, n_keys)]
        columns = {
            name: candidates[name].copy() for name in ("shard", "offset", "n_tokens")
        }
        located = pa.record_batch(
            {"key": batch["key"], "copies": batch["copies"], **columns}
        )
        yield located.filter(candidates["fingerprint"] == hashes["fingerprint"])


def _with_hashes(df: DataFrame, n_parts: int) -> DataFrame:
    digest = F.sha2(F.col("key").cast("string"), 256)
    part = F.conv(F.left(digest, F.lit(8)), 16, 10).cast("long") % n_parts
    return df.filter("key IS NOT NULL").withColumns(
        {"hashes": F.unhex(digest), "part": part}
    )


def _unpack_hashes(digests: pa.Array) -> np.ndarray:
    return utf8_bytes(digests.cast(pa.binary())).values.view(_HASHES_DTYPE)


def _compute_slot_indices(
    hashes: np.ndarray, pilots: np.ndarray, n_keys: int
) -> np.ndarray:
    key_pilots = pilots[perfect_hash.bucket_indices(hashes["bucket"], n_keys)]
    return perfect_hash.slot_indices(hashes["slot"], key_pilots, n_keys)


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, position: int, count: int = 1
) -> np.ndarray:
    return np.frombuffer(file.read_at(count * dtype.itemsize, position), dtype, count)


def _slot_table_offset(n_keys: int) -> int:
    return perfect_hash.bucket_count(n_keys) * PILOT_DTYPE.itemsize


def _read_key_locations(spark: SparkSession, uri: str) -> DataFrame:
    return spark.read.parquet(StoragePath(spark, f"{uri}/keys").pattern)


def _key_type(df: DataFrame) -> str:
    return df.schema["key"].dataType.simpleString()


def _shard_uri(uri: str, shard: int) -> str:
    return f"{uri}/shards/{shard:06d}.bin"


def _index_uri(uri: str, part: int) -> str:
    return f"{uri}/index/{part:06d}.mph"
