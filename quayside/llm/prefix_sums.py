"""Prefix sums in pseudorandom hash order, for groups of any size, using only built-in functions.

Hash keys are uniformly distributed, so their leading bits split a group into equal ranges without
sampling. Each range is sorted and summed independently, then offset by the total of the preceding
ranges. Only a hot key can skew a range, in which case the range is split into parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.frames import store, unique_column_name

# Ranges with at most this many rows are never worth splitting.
_SMALL_RANGE = 1000


class RandomOrder:
    """Orders the rows of each group by a seeded hash of ``key_cols``.

    The order is independent of partitioning. Null is treated as a regular group, and rows with
    equal keys are adjacent, sorted by ascending ``amount``. ``df`` is read twice.
    """

    def __init__(
        self,
        df: DataFrame,
        group: str,
        key_cols: Sequence[str],
        amount: Column,
        seed: int,
    ):
        names = ("_group", "_range", "_part", "_key", "_amount", "_carry")
        self._working = [unique_column_name(df, name) for name in names]
        self._group, self._range, self._part, self._key, self._amount, self._carry = (
            self._working
        )
        self._share = [self._group, self._range, self._part]

        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sort_key = F.xxhash64(F.lit(seed), *key_cols)
        self._rows = df.withColumns(
            {
                # Wrap the group in a struct to make the join key null-safe.
                self._group: F.struct(F.col(group).alias("value")),
                self._range: F.shiftright(
                    sort_key, 64 - (2 * n_partitions).bit_length()
                ),
                self._part: F.lit(0),
                self._key: sort_key,
                self._amount: amount.cast("long"),
            }
        )
        self._subtotals = self._subtotals_of(self._rows)
        row_count, max_range_rows = self._subtotals.agg(
            F.sum("n_rows"), F.max("n_rows")
        ).first()
        skew_threshold = max((row_count or 0) / n_partitions, _SMALL_RANGE)
        if row_count and max_range_rows > skew_threshold:
            self._cut_ranges(F.col("n_rows") > skew_threshold)

    def totals(self) -> DataFrame:
        """Return each ``group`` with the ``total`` of its amounts."""
        group = F.col(self._group)["value"].alias("group")
        return self._subtotals.groupBy(group).agg(F.sum("subtotal").alias("total"))

    def with_sum_before(self, output_col: str) -> DataFrame:
        """Return the rows with the exclusive prefix sum of their group's amounts as ``output_col``."""
        group_window = Window.partitionBy(self._group).orderBy(self._range, self._part)
        offset = F.sum("subtotal").over(group_window) - F.col("subtotal")
        offsets = self._subtotals.select(*self._share, offset.alias(self._carry))
        part_window = (
            Window.partitionBy(self._share)
            .orderBy(self._key, self._amount)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        prefix_sum = (
            F.col(self._carry)
            + F.sum(self._amount).over(part_window)
            - F.col(self._amount)
        )
        # A sort-merge join lets the window reuse its partitioning, so the rows are shuffled once.
        joined = self._rows.join(offsets.hint("merge"), self._share)
        return joined.withColumn(output_col, prefix_sum).drop(*self._working)

    def _subtotals_of(self, df: DataFrame) -> DataFrame:
        aggregates = F.sum(self._amount).alias("subtotal"), F.count("*").alias("n_rows")
        return store(df.groupBy(self._share).agg(*aggregates))

    def _cut_ranges(self, is_skewed: Column) -> None:
        """Split skewed ranges into ordered parts, breaking ties by input partition id.

        Part boundaries are sampled, so the result is materialized to keep them stable across reads.
        """
        range_keys = [self._group, self._range]
        # Safe to broadcast: each exceeds the average partition size, so there are fewer than partitions.
        skewed_ranges = F.broadcast(
            self._subtotals.filter(is_skewed).select(range_keys)
        )
        split_rows = store(
            self._rows.withColumn(self._part, F.spark_partition_id())
            .join(skewed_ranges, range_keys, "left_semi")
            .repartitionByRange(self._group, self._key, self._amount, self._part)
            .withColumn(self._part, F.spark_partition_id())
        )
        self._rows = self._rows.join(skewed_ranges, range_keys, "left_anti").union(
            split_rows
        )
        self._subtotals = self._subtotals.filter(~is_skewed).union(
            self._subtotals_of(split_rows)
        )
