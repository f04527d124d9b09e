"""Read WARC files, reassembling segmented records and decoding chunked transfer encoding."""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.frames import (
    MAX_COPIES_PER_CHUNK,
    replicate_rows,
    repartition_copies,
    store,
    unless_chosen,
)
from quayside.llm.task_files import open_file, executor_uri
from quayside.llm.tasks import SLICE_BYTES, Batches, map_batches, text_slices
from quayside.llm.warc_format import (
    MalformedError,
    read_http_payload,
    parse_records,
    read_remaining,
    parse_non_negative_int,
)
from quayside.llm.warc_writer import MANIFEST, PAGE_ID_HEADER
from quayside.operators.joins import lookup_join
from quayside.sources.files import StoragePath

PART_BYTES = 64 << 20

_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "date": "warc-date",
    "url": "warc-target-uri",
    "page_id": PAGE_ID_HEADER.lower(),
    "refers_to": "warc-refers-to",
    "content_type": "content-type",
}
_METADATA_COLUMNS = [*_HEADER_COLUMNS, "file"]
_RECORD_FIELDS = [
    *((name, "string") for name in [*_METADATA_COLUMNS, "status", "payload_digest"]),
    ("payload_bytes", "long"),
    ("part", "long"),
    ("payload", "binary"),
]
# A scanned segment has a null status and carries its raw block in the payload column.
_SCANNED_FIELDS = [
    ("origin", "string"),
    ("number", "long"),
    ("total_length", "long"),
    *_RECORD_FIELDS,
]
_ASSEMBLED_FIELDS = [("copies", "long"), *_RECORD_FIELDS]
_ARROW_TYPES = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
# By default, Parquet buffers 100 rows, however large, before its first size check.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "2",
    "parquet.block.size": str(16 << 20),
}

Decoder = Callable[[dict, BinaryIO], Iterator[dict]]


class _InvalidSegmentsError(Exception):
    """Raised when segments cannot be reassembled. The message is the record's error status."""


def read_warc(
    spark: SparkSession,
    location: str,
    with_payloads: bool = True,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Recursively read ``.warc`` and ``.warc.gz`` files into one row per logical record.

    The columns are ``record_id``, ``record_type``, ``date``, ``url``, ``page_id``, ``refers_to``
    and ``content_type`` (null if the header is missing), plus ``file``, ``status`` and ``payload``.
    The payload is the de-chunked body for HTTP messages and the raw block otherwise.
    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) are computed from the bytes read. They are
    populated even when ``with_payloads`` is False, in which case every payload is null.

    Records can be any size. A payload larger than ``part_bytes`` is split across rows, numbered by
    ``part`` from 0. The last row has the size, digest and status of the full record; earlier rows
    have the status ``continued``. A task holds only one stored record or segment, and one part, in
    memory at a time.

    Segments can be spread across files in any order. Duplicate records are preserved. Corrupt
    input does not raise; it produces a null payload and one of these statuses instead of ``ok``:

    - ``missing_segment``: numbers are not contiguous from 1 to a segment with the total length;
    - ``conflicting_segments``: two segments have the same number but different bytes;
    - ``length_mismatch``: the segment lengths do not sum to the declared total length;
    - ``bad_framing``: the HTTP headers or chunks are malformed;
    - ``damaged_file``: the rest of the file cannot be parsed. Earlier records are still returned.

    Files are decompressed once and staged as Parquet in the shared folder, and only segments are
    shuffled. A folder with no archives returns an empty DataFrame.
    """
    if part_bytes < 1:
        raise ValueError("a part needs at least one byte")
    decode = partial(_decode_record, with_payloads, part_bytes)
    files = _list_archive_files(spark, location)
    with unless_chosen(spark, _LARGE_ROW_PARQUET_OPTIONS):
        scanned = store(
            map_batches(files, partial(_scan, decode), _to_ddl(_SCANNED_FIELDS))
        )
        segments = _deduplicate_and_sort_segments(scanned.filter("status IS NULL"))
        assembled = store(
            map_batches(
                segments,
                partial(_reassemble_segments, decode),
                _to_ddl(_ASSEMBLED_FIELDS),
            )
        )
    unsegmented = scanned.filter("status IS NOT NULL").select(
        [name for name, _ in _RECORD_FIELDS]
    )
    # Reshuffle only heavily duplicated records, to spread their replication across tasks.
    is_skewed = F.col("copies") > MAX_COPIES_PER_CHUNK
    skewed = repartition_copies(assembled.filter(is_skewed), "record_id", "part")
    return unsegmented.unionByName(
        replicate_rows(assembled.filter(~is_skewed).unionByName(skewed))
    )


def build_capture_index(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit in ``read_warc`` output, without payloads.

    Revisits take ``payload_bytes`` and ``payload_digest`` from the referenced record, and its page
    ID as ``original_page_id``. All three are null if the referenced record is missing.
    """
    is_capture = "record_type IN ('response', 'revisit') AND status != 'continued'"
    captures = records.filter(is_capture).drop("part", "payload")
    responses = captures.filter("record_type = 'response'")
    payload_metadata = F.expr(
        "struct(payload_bytes, payload_digest, page_id AS original_page_id)"
    )
    originals = (
        responses.groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.max(payload_metadata).alias("original"))
        .select("refers_to", "original.*")
    )
    revisits = captures.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    return responses.unionByName(
        lookup_join(revisits, originals, "refers_to"), allowMissingColumns=True
    )


def _list_archive_files(spark: SparkSession, location: str) -> DataFrame:
    """Return each archive's ``path`` from the manifest, falling back to a recursive listing."""
    folder = StoragePath(spark, location)
    if (folder / MANIFEST).exists():
        manifest = spark.read.parquet((folder / MANIFEST).pattern + "/*.parquet")
        files = manifest.select(
            F.concat(F.lit(f"{executor_uri(folder)}/"), "file").alias("path")
        )
    else:
        options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
        files = spark.read.load(folder.pattern, "binaryFile", **options).select("path")
    # Paths are tiny but the files are large, so Spark must not coalesce these partitions by size.
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(max(min(files.count(), max_partitions), 1))


def _scan(decode: Decoder, batches: Batches) -> Batches:
    paths = (path for batch in batches for path in batch["path"].to_pylist())
    return _to_record_batches(
        (row for path in paths for row in _scan_file(path, decode)), _SCANNED_FIELDS
    )


def _scan_file(path: str, decode: Decoder) -> Iterator[dict]:
    """Decode a file's unsegmented records and pass its segments through for later reassembly."""
    try:
        for headers, block in _read_raw_records(path):
            if _is_segment(headers):
                yield _extract_metadata(headers, path) | {
                    "origin": headers.get("warc-segment-origin-id"),
                    "number": parse_non_negative_int(headers.get("warc-segment-number"))
                    or 0,
                    "total_length": parse_non_negative_int(
                        headers.get("warc-segment-total-length")
                    ),
                    "payload": block,
                }
            else:
                yield from decode(_extract_metadata(headers, path), io.BytesIO(block))
    except MalformedError:
        yield {"file": path, "status": "damaged_file"}


def _read_raw_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    with open_file(path) as file:
        stream = io.BufferedReader(file, 1 << 20)
        try:
            yield from parse_records(
                gzip.open(stream) if path.endswith(".gz") else stream
            )
        except (gzip.BadGzipFile, zlib.error, EOFError) as error:
            raise MalformedError("the compressed stream is damaged") from error


def _is_segment(headers: dict[str, str]) -> bool:
    return (
        "warc-segment-number" in headers or headers.get("warc-type") == "continuation"
    )


def _extract_metadata(headers: dict[str, str], path: str) -> dict:
    row = {column: headers.get(header) for column, header in _HEADER_COLUMNS.items()}
    return row | {"page_id": row["page_id"] and unquote(row["page_id"]), "file": path}


def _deduplicate_and_sort_segments(segments: DataFrame) -> DataFrame:
    """Deduplicate segments, partition them by origin and sort them by segment number.

    ``copies`` is the occurrence count for a first segment and 1 for any other segment.
    """
    # A first segment is its own origin. Segments with no ID fall back to their payload hash.
    origin = F.coalesce("origin", "record_id", F.sha1("payload"))
    deduplicated = segments.groupBy(origin.alias("origin"), "number", "payload").agg(
        F.min(F.struct(*_METADATA_COLUMNS)).alias("description"),
        F.max("total_length").alias("total_length"),
        F.greatest(F.count_if(F.col("number") == 1), F.lit(1)).alias("copies"),
    )
    return deduplicated.repartition("origin").sortWithinPartitions(
        "origin", "number", "description"
    )


def _reassemble_segments(decode: Decoder, batches: Batches) -> Batches:
    """Stream each origin's segments through the decoder to avoid buffering the full record."""

    def decode_segments(segments: Iterator[dict]) -> Iterator[dict]:
        first = next(segments)
        stream = io.BufferedReader(
            _BlockStream(_iter_validated_blocks(chain([first], segments)))
        )
        return decode(first["description"] | {"copies": first["copies"]}, stream)

    sub_batches = (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["payload"])
    )
    groups = groupby(
        (row for sub_batch in sub_batches for row in sub_batch.to_pylist()),
        itemgetter("origin"),
    )
    return _to_record_batches(
        (row for _, group in groups for row in decode_segments(group)),
        _ASSEMBLED_FIELDS,
    )


def _iter_validated_blocks(segments: Iterable[dict]) -> Iterator[bytes]:
    """Yield sorted segments' blocks up to the first error, raising only after all are consumed."""
    error_status = None
    previous_number = None
    length = 0
    total_length = -1
    for expected_number, segment in enumerate(segments, 1):
        if segment["number"] == previous_number:
            error_status = "conflicting_segments"
        elif segment["number"] != expected_number:
            error_status = error_status or "missing_segment"
        if segment["total_length"] is not None:
            total_length = max(total_length, segment["total_length"])
        previous_number = segment["number"]
        length = length + len(segment["payload"])
        if not error_status:
            yield segment["payload"]
    if error_status or total_length < 0:
        raise _InvalidSegmentsError(error_status or "missing_segment")
    if length != total_length:
        raise _InvalidSegmentsError("length_mismatch")


class _BlockStream(io.RawIOBase):
    """A read-only stream over an iterator of byte blocks."""

    def __init__(self, blocks: Iterator[bytes]):
        self._blocks = filter(None, blocks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._blocks, b""))
        size = min(len(buffer), len(remaining))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size


def _decode_record(
    with_payloads: bool, part_bytes: int, row: dict, block: BinaryIO
) -> Iterator[dict]:
    """Decode a record incrementally, yielding one row per payload part."""
    digest = hashlib.sha1()
    size = 0
    buffer = bytearray()
    part = 0
    try:
        for chunk in _iter_payload_chunks(row["content_type"], block):
            digest.update(chunk)
            size += len(chunk)
            if with_payloads:
                buffer += chunk
            while len(buffer) > part_bytes:
                yield row | {
                    "status": "continued",
                    "part": part,
                    "payload": buffer[:part_bytes],
                }
                del buffer[:part_bytes]
                part += 1
    except _InvalidSegmentsError as error:
        result = {"status": str(error)}
    except MalformedError:
        result = {"status": "bad_framing"}
    else:
        result = {
            "status": "ok",
            "payload_bytes": size,
            "payload_digest": digest.hexdigest(),
        }
        result["payload"] = buffer if with_payloads else None
    yield row | result | {"part": part}


def _iter_payload_chunks(content_type: str | None, block: BinaryIO) -> Iterator[bytes]:
    is_http = (content_type or "").lower().startswith("application/http")
    try:
        yield from read_http_payload(block) if is_http else read_remaining(block)
    finally:
        # Drain the stream: segment errors surface at EOF and override framing errors they cause.
        deque(read_remaining(block), maxlen=0)


def _to_record_batches(rows: Iterator[dict], fields: list[tuple[str, str]]) -> Batches:
    """Group rows into size-bounded Arrow batches, estimating row size from the last column."""
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    buffer, size, payload_col = [], 0, fields[-1][0]
    for row in rows:
        buffer.append(row)
        size += len(row.get(payload_col) or b"") + 512
        if size >= 2 * SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _to_ddl(fields: list[tuple[str, str]]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in fields)
