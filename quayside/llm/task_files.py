"""Executor-side file I/O for formats that Spark has no writer for.

Locations use Spark's path syntax and must be on a file system that Arrow also supports, such as a
shared mount, HDFS or S3.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from quayside.sources.files import StoragePath


def new_output_folder(spark: SparkSession, location: str) -> str:
    """Create an output directory and return its URI. Raise if it exists and is not empty."""
    folder = StoragePath(spark, location)
    if folder.names():
        raise FileExistsError(f"{location} is not empty")
    folder.make_folder()
    return executor_uri(folder)


def executor_uri(folder: StoragePath) -> str:
    """Return a directory's URI for use on executors, checking it on the driver to fail fast."""
    uri = folder.resolved()
    try:
        fs, path = _resolve(uri)
        fs.get_file_info(path)
    except (pa.ArrowException, OSError) as error:
        raise ValueError(
            f"tasks cannot open {folder}, as Arrow cannot reach {uri}"
        ) from error
    return uri


def open_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve(uri)
    return fs.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so that task retries are safe."""
    fs, path = _resolve(uri)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid4().hex}"
    fs.create_dir(folder)
    stream = fs.open_output_stream(temp_path, compression=None, buffer_size=1 << 20)
    try:
        with stream:
            yield stream
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)


def _resolve(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(_to_arrow_uri(uri))


def _to_arrow_uri(uri: str) -> str:
    """Map Hadoop's ``s3a`` and ``s3n`` schemes to Arrow's ``s3`` and percent-encode the URI."""
    return quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@")
