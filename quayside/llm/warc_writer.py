"""Write web pages to WARC files, deduplicating payloads with revisit records."""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.frames import broadcast_if_small, store
from quayside.llm.task_files import create_file, new_output_folder
from quayside.llm.tasks import Batches, map_batches, text_slices
from quayside.llm.warc_format import Headers, format_record, format_http_response
from quayside.sources.scratch import temporary_folder

MANIFEST = "_manifest"
PAGE_ID_HEADER = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="


@dataclass(frozen=True)
class WarcLayout:
    """Size thresholds for WARC output, in bytes. None disables segmentation or chunking.

    Blocks larger than ``segment_bytes`` overflow into continuation records, which may span files.
    Payloads larger than ``chunk_bytes`` use chunked transfer encoding. Payloads smaller than
    ``least_revisit_bytes`` are never deduplicated, since a revisit record would save no space.
    The writer rolls over to a new file once the current one reaches ``file_bytes``.
    """

    segment_bytes: int | None = 16 << 10
    chunk_bytes: int | None = 4 << 10
    least_revisit_bytes: int = 1000
    file_bytes: int = 1 << 30

    def __post_init__(self):
        if any(size is not None and size < 1 for size in vars(self).values()):
            raise ValueError("sizes must be at least 1")


def write_warc(
    pages: DataFrame,
    location: str,
    layout: WarcLayout = WarcLayout(),
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> None:
    """Write one record per row to ``.warc.gz`` files in a new folder, along with a manifest.

    Among pages with identical payloads, the one with the highest ID is written as a ``response``
    and the rest as ``revisit`` records that reference it. Null IDs rank lowest, and ties are broken
    by a hash of the URL. Duplicate rows produce identical records. A null payload is treated as
    empty, and a null ID or URL omits the corresponding header. Invalid URL characters are
    percent-encoded. Other columns are ignored, and empty input produces no archives.

    Each task attempt writes its own files; the manifest lists only those from committed attempts.
    """
    spark = pages.sparkSession
    uri = new_output_folder(spark, location)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    hashed_pages = (
        pages.select(id_col, url_col, payload)
        .toDF("id", "url", "payload")
        .withColumn("content", F.sha2("payload", 256))
        .withColumn("name", F.md5(F.to_json(F.struct("id", "url", "content"))))
    )
    originals = (
        hashed_pages.filter(F.length("payload") >= layout.least_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("id", "name"))["name"].alias("original"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    with temporary_folder(spark) as temp_folder:
        originals_lookup = broadcast_if_small(store(originals.drop("n"), temp_folder))
        captures = hashed_pages.join(originals_lookup, "content", "left").selectExpr(
            "string(id) AS id",
            "url",
            "payload",
            "name",
            "nullif(original, name) AS original",
        )
        files = map_batches(
            captures, partial(_write_files, uri, layout, date), "file string"
        )
        files.write.parquet(f"{uri}/{MANIFEST}")


def _write_files(uri: str, layout: WarcLayout, date: str, batches: Batches) -> Batches:
    sub_batches = (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["payload"])
    )
    pages = (page for sub_batch in sub_batches for page in sub_batch.to_pylist())
    records = (
        record for page in pages for record in _build_page_records(page, layout, date)
    )
    record = next(records, None)
    while record:
        filename = f"{uuid4().hex}.warc.gz"
        info_headers = _build_headers("warcinfo", filename, date) | {
            "Content-Type": "application/warc-fields"
        }
        with create_file(f"{uri}/{filename}") as file:
            bytes_written = file.write(
                _to_gzip_member(
                    info_headers, b"software: quayside\r\nformat: WARC 1.1\r\n"
                )
            )
            while True:
                bytes_written += file.write(_to_gzip_member(*record))
                record = next(records, None)
                if not record or bytes_written >= layout.file_bytes:
                    break
        yield pa.record_batch({"file": [filename]})


def _build_page_records(
    page: dict, layout: WarcLayout, date: str
) -> Iterator[tuple[Headers, bytes]]:
    record_key = page["name"]
    payload = page["payload"]
    target_header = {
        "WARC-Target-URI": page["url"] and quote(page["url"], _URI_PUNCTUATION)
    }
    capture_headers = target_header | {
        PAGE_ID_HEADER: page["id"] and quote(page["id"]),
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
    }
    if page["original"]:
        revisit_headers = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["original"]),
        }
        yield _build_headers(
            "revisit", record_key, date
        ) | capture_headers | revisit_headers, b""
        return

    block = format_http_response(payload, layout.chunk_bytes)
    response_headers = _build_headers("response", record_key, date) | capture_headers
    response_headers["Content-Type"] = "application/http; msgtype=response"
    segment_size = layout.segment_bytes or len(block)
    yield response_headers | {
        "WARC-Segment-Number": 1 if len(block) > segment_size else None
    }, block[:segment_size]
    for number, start in enumerate(range(segment_size, len(block), segment_size), 2):
        segment_headers = {
            "WARC-Segment-Origin-ID": response_headers["WARC-Record-ID"],
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_size >= len(block) else None
            ),
        }
        headers = (
            _build_headers("continuation", f"{record_key}/{number}", date)
            | target_header
            | segment_headers
        )
        yield headers, block[start : start + segment_size]


def _build_headers(record_type: str, record_key: str, date: str) -> dict[str, object]:
    return {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(record_key),
        "WARC-Date": date,
    }


def _record_id(record_key: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, record_key).urn}>"


def _to_gzip_member(headers: Headers, block: bytes) -> bytes:
    """Compress a record as a separate gzip member so readers can seek to any record."""
    return gzip.compress(format_record(headers, block), compresslevel=1, mtime=0)
