"""Helpers for running Python on executors over size-bounded slices of a text column."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import wraps
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.llm.frames import unique_column_name
from quayside.operators.frames import with_column_evaluated_once
from quayside.sources.scratch import session_folder

# Vectorized code needs up to 25 bytes of memory per byte of prose. Texts are never split across
# slices, so task memory scales with this size or the longest text, whichever is larger.
SLICE_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]

_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package as a zip so that executors can import it without installing it."""
    package = Path(__file__).parents[1]
    # If the package is not a directory, it came from an archive that ``spark-submit`` has shipped.
    if spark.sparkContext in _SHIPPED_CONTEXTS or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for file in package.rglob("*.py"):
            archive.write(file, file.relative_to(package.parent))
    folder = session_folder(spark)
    path = folder / f"{Path(str(folder)).name}.zip"
    path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(path.absolute())
    _SHIPPED_CONTEXTS.add(spark.sparkContext)


def sanitize_text(text: Column | str) -> Column:
    """Make text safe for Python: replace null with an empty string, invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of about ``slice_bytes`` each, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // slice_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def with_text_fields(
    docs: DataFrame,
    text_col: str,
    text_fn: Callable[[pa.StringArray], list],
    fields_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``fields_ddl``. ``text_fn`` must return one array per column.

    Only the text is serialized to Python, and only once regardless of how the new columns are used.
    """
    ship_library(docs.sparkSession)
    schema = StructType.fromDDL(fields_ddl)
    names = schema.names

    @F.arrow_udf(schema)
    def compute_fields(texts: pa.Array) -> pa.Array:
        parts = [
            text_fn(texts[rows].cast(pa.string()))
            for rows in text_slices(texts, slice_bytes)
        ]
        _release_memory()
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(part, names) for part in parts]
        )

    struct_col = unique_column_name(docs, "_measured")
    result = with_column_evaluated_once(
        docs, struct_col, compute_fields(sanitize_text(text_col))
    )
    return result.withColumns({name: F.col(struct_col)[name] for name in names}).drop(
        struct_col
    )


def map_batches(
    df: DataFrame, batch_fn: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow``, shipping this library first and releasing Arrow memory afterwards."""
    ship_library(df.sparkSession)

    # Preserve the function's name so that it appears in the query plan.
    @wraps(getattr(batch_fn, "func", batch_fn))
    def run_with_cleanup(batches: Batches) -> Batches:
        yield from batch_fn(batches)
        _release_memory()

    return df.mapInArrow(run_with_cleanup, schema)


def _release_memory() -> None:
    """Release unused Arrow pool memory to the OS, as an idle worker would otherwise retain it."""
    pa.default_memory_pool().release_unused()
