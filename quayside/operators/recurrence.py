"""First-order linear recurrences, which cannot be expressed with window functions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType


def with_recurrence(
    df: DataFrame, name: str, by: str, order: str, first: str, factor: str, offset: str
) -> DataFrame:
    """Add column ``name``: ``first`` on a group's first row, then ``factor * previous + offset``.

    ``first``, ``factor`` and ``offset`` are SQL expressions that must yield non-null numbers. Sorted
    rows are streamed in Arrow batches with only the last value carried over, so a group never has
    to fit in memory.
    """
    is_first = F.row_number().over(Window.partitionBy(by).orderBy(order)) == 1
    coefficients_df = df.withColumn("_is_first", is_first).selectExpr(
        *df.columns,
        f"double(if(_is_first, 0, {factor})) AS _factor",
        f"double(if(_is_first, {first}, {offset})) AS _offset",
    )

    def prefix_scan(batches):
        previous = 0.0
        for batch in filter(len, batches):
            factors = np.array(batch["_factor"])
            offsets = np.array(batch["_offset"])
            # Hillis-Steele scan: compose each step with the one 1, 2, 4, ... rows back until it
            # reaches the start of the batch.
            stride = 1
            while stride < len(batch):
                offsets[stride:] += factors[stride:] * offsets[:-stride]
                factors[stride:] = factors[stride:] * factors[:-stride]
                stride *= 2
            values = factors * previous + offsets
            previous = values[-1]
            yield batch.drop_columns(["_factor", "_offset"]).append_column(
                name, pa.array(values)
            )

    schema = StructType(list(df.schema)).add(name, DoubleType())
    return coefficients_df.sortWithinPartitions(by, order).mapInArrow(
        prefix_scan, schema
    )
