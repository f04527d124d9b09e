"""Running totals and row numbers over groups of any size.

A window function processes each group in a single task, which does not scale to a global ranking or
a SKU with a third of all events. This module range-partitions the rows into similarly sized slices
instead. It computes running aggregates within each slice, then combines them with the subtotals of
the preceding slices.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.sources.scratch import checkpoint

SLICE_ROWS = 500_000


@dataclass(frozen=True)
class RangePartitionedRows:
    """Rows split into range partitions (slices) by a sort key that is unique within each group.

    ``terms`` (SQL expressions) and ``by`` may only reference columns that existed when the rows
    were partitioned.
    """

    _order: tuple[Column | str, ...]
    _sliced: DataFrame
    _slice_count: int
    _result: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, *order: Column | str, slices: int | None = None
    ) -> RangePartitionedRows:
        """Range-partition ``df``. Start ``order`` with the grouping columns if there are many groups.

        Range boundaries are sampled, so the result is checkpointed to keep them consistent across
        reads. Oversized partitions trigger a second repartition; set ``slices`` high enough to
        avoid it.
        """
        partitioned_df = _slice(df, order, slices)
        if (num_partitions := partitioned_df.rdd.getNumPartitions()) > 1:
            target_partitions = math.ceil(partitioned_df.count() / SLICE_ROWS)
            if target_partitions > 2 * num_partitions:
                partitioned_df = _slice(
                    partitioned_df.drop("_slice", "_all_rows"), order, target_partitions
                )
        return cls(
            order, partitioned_df, partitioned_df.rdd.getNumPartitions(), partitioned_df
        )

    @property
    def rows(self) -> DataFrame:
        return self._result.drop("_slice", "_all_rows")

    def with_sums(
        self, terms: Mapping[str, str], by: Sequence[str] = ()
    ) -> RangePartitionedRows:
        """Add a per-group running sum of each named expression, including the current row.

        Expressions must be non-null. Use the expression ``1`` to get row numbers.
        """
        return self._accumulate(
            terms,
            by,
            F.sum,
            lambda local, carry: local + F.coalesce(carry, F.lit(0)),
            last_row=0,
        )

    def with_earlier_max(
        self, terms: Mapping[str, str], by: Sequence[str] = ()
    ) -> RangePartitionedRows:
        """Add a per-group running maximum of each named expression, excluding the current row."""
        return self._accumulate(terms, by, F.max, F.greatest, last_row=-1)

    def _accumulate(
        self,
        terms: Mapping[str, str],
        by: Sequence[str],
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        last_row: int,
    ) -> RangePartitionedRows:
        # Wrap the grouping columns in a struct to make the join on them null-safe.
        group_key = (F.struct(*by) if by else F.col("_all_rows")).alias("_group")
        totals = {name: aggregate(F.expr(expr)) for name, expr in terms.items()}
        local_window = (
            Window.partitionBy("_slice", "_group")
            .orderBy(*self._order)
            .rowsBetween(Window.unboundedPreceding, last_row)
        )
        new_columns = {name: total.over(local_window) for name, total in totals.items()}
        df = self._result.select("*", group_key)
        if self._slice_count > 1:
            carry_df = _compute_preceding_totals(
                self._sliced.select("*", group_key), totals, aggregate
            )
            # An explicit partition count stops Spark from coalescing slices that compress well.
            df = df.repartition(self._slice_count, "_slice", "_group")
            df = df.join(carry_df, ["_slice", "_group"])
            new_columns = {
                name: combine(local, F.col(f"_carry_{name}"))
                for name, local in new_columns.items()
            }
        return replace(
            self,
            _result=df.withColumns(new_columns).select(
                *self._result.columns, *new_columns
            ),
        )


def _slice(
    df: DataFrame, order: Sequence[Column | str], slices: int | None
) -> DataFrame:
    partitioned_df = (
        df.repartitionByRange(slices, *order)
        if slices
        else df.repartitionByRange(*order)
    )
    return checkpoint(
        partitioned_df.selectExpr(
            "*", "spark_partition_id() AS _slice", "0 AS _all_rows"
        )
    )


def _compute_preceding_totals(
    partitioned_df: DataFrame,
    totals: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
) -> DataFrame:
    """For each slice and group, aggregate the group's subtotals from all preceding slices.

    The window processes only one subtotal per slice, regardless of group size.
    """
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return partitioned_df.groupBy("_slice", "_group").agg(
        *[
            aggregate(total).over(preceding_window).alias(f"_carry_{name}")
            for name, total in totals.items()
        ]
    )
