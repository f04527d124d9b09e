"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

Headers = Mapping[str, object]

_MAX_LINE_BYTES = 1 << 24
_READ_BUFFER_BYTES = 1 << 20
_LINE_ENDINGS = b"\r\n", b"\n"
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t\r]*$", re.I | re.M
)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")


class MalformedError(ValueError):
    """Raised when the input does not conform to the expected format."""


def format_record(headers: Headers, block: bytes) -> bytes:
    """Serialize one WARC record, omitting headers whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and its content block."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise MalformedError("a record does not start with its version")
        headers, name = {}, None
        while (
            line := stream.readline(_MAX_LINE_BYTES)
            .decode(errors="replace")
            .rstrip("\r\n")
        ):
            if line[0] in " \t" and name:
                headers[name] = f"{headers[name]} {line.strip()}".lstrip()
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                headers[name] = value.strip()
        length = parse_non_negative_int(headers.get("content-length"))
        if length is None:
            raise MalformedError("a record has no length")
        yield headers, b"".join(_read_exactly(stream, length))


def _read_exactly(stream: BinaryIO, length: int) -> Iterator[bytes]:
    """Read ``length`` bytes in chunks, as a corrupt length may exceed the file size or memory."""
    while length:
        chunk = stream.read(min(length, _READ_BUFFER_BYTES))
        if not chunk:
            raise MalformedError("fewer bytes follow than were stated")
        length -= len(chunk)
        yield chunk


def read_remaining(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the rest of a stream in bounded chunks."""
    while chunk := stream.read(_READ_BUFFER_BYTES):
        yield chunk


def parse_non_negative_int(text: str | None) -> int | None:
    return int(text) if text and text.isdecimal() and len(text) < 19 else None


def format_http_response(payload: bytes, chunk_bytes: int | None) -> bytes:
    """Serialize an HTML response, using chunked encoding if the body exceeds ``chunk_bytes``."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if chunk_bytes is None or len(payload) <= chunk_bytes:
        return b"%bContent-Length: %d\r\n\r\n%b" % (head, len(payload), payload)
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    body = b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
    return b"%bTransfer-Encoding: chunked\r\n\r\n%b0\r\n\r\n" % (head, body)


def read_http_payload(message: BinaryIO) -> Iterator[bytes]:
    """Stream an HTTP message body, stripping transfer framing, chunk extensions and trailers.

    An empty message is treated as having an empty body.
    """
    if not message.readline(_MAX_LINE_BYTES):
        return
    is_chunked = False
    while (line := message.readline(_MAX_LINE_BYTES)) not in _LINE_ENDINGS:
        if not line.endswith(b"\n"):
            raise MalformedError("the HTTP headers do not end")
        is_chunked = is_chunked or bool(_CHUNKED_ENCODING_PATTERN.match(line))
    yield from _decode_chunked_body(message) if is_chunked else read_remaining(message)


def _decode_chunked_body(body: BinaryIO) -> Iterator[bytes]:
    while size_match := _CHUNK_SIZE_PATTERN.match(body.readline(_MAX_LINE_BYTES)):
        size = int(size_match[1], 16)
        if size == 0:
            return
        yield from _read_exactly(body, size)
        if body.readline(2) not in _LINE_ENDINGS:
            break
    raise MalformedError("the chunks are cut off or do not have their stated sizes")
