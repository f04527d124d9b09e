"""Streaming upserts with incremental maintenance of derived tables."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.models.staging import stage
from quayside.operators.upsert import row_upsert_rule, collapse_to_patches
from quayside.schema import SourceTable
from quayside.session import run_concurrently
from quayside.sources.files import StoragePath
from quayside.sources.keyed import KeyedTable
from quayside.sources.scratch import materialize
from quayside.sources.warehouse import KeyedTableSpec, Warehouse
from quayside.streaming.runner import FolderStream


@dataclass(frozen=True)
class PendingUpsert:
    """A batch's uncommitted patches for a table, and the resulting delta.

    ``difference`` holds the staged delta: pre-images with ``weight`` -1 and post-images with 1.
    """

    target: KeyedTable
    table: SourceTable
    patches: DataFrame
    difference: DataFrame

    @classmethod
    def prepare(
        cls,
        target: KeyedTable,
        table: SourceTable,
        records: DataFrame,
        load_time: datetime,
        work_dir: StoragePath,
    ) -> PendingUpsert:
        work_dir = work_dir / table.name
        patches = materialize(
            collapse_to_patches(records, table, load_time), work_dir / "patches"
        )
        # The lookup runs one task per bucket, so rebalance to avoid writing many small files.
        existing_df = target.read(patches.select(*table.key)).hint("rebalance")
        before_df = materialize(existing_df, work_dir / "before")
        after_df = target.rule.apply(before_df, patches)
        delta_df = with_weight(stage(before_df, table), -1).union(
            with_weight(stage(after_df, table))
        )
        return cls(
            target, table, patches, materialize(delta_df, work_dir / "difference")
        )

    def rows_before(self, keys: DataFrame) -> DataFrame:
        """Return the current (pre-commit) staged rows for the given keys."""
        return stage(self.target.read(keys), self.table)

    def commit(self) -> None:
        self.target.upsert(self.patches)


def with_weight(df: DataFrame, weight: int = 1) -> DataFrame:
    """Add a ``weight`` column that marks rows as insertions (1) or retractions (-1)."""
    return df.withColumn("weight", F.expr(f"{weight}L"))


def define_totals_table(
    name: str,
    key: Sequence[str],
    dimensions: Mapping[str, str],
    sums: Sequence[str] = (),
) -> KeyedTableSpec:
    """Define a live table of ``row_count`` and ``sums`` per key and ``dimensions`` (name to type)."""
    grain = dict.fromkeys(key, "string") | dimensions
    columns = grain | dict.fromkeys(["row_count", *sums], "bigint")
    return KeyedTableSpec(
        "live", name, row_upsert_rule(columns, key, keep="row_count > 0")
    )


class KeyedTotals:
    """Incrementally maintains a table defined by ``define_totals_table``.

    Streams use these totals to avoid scanning a table by a non-key column. Dimensions have low
    cardinality, such as dates, so even a hot key has few rows.
    """

    def __init__(self, warehouse: Warehouse, spec: KeyedTableSpec):
        self.table = warehouse.keyed(spec)
        self._name = spec.name
        self._key = list(spec.rule.key)
        columns = list(spec.rule.columns)
        self._grain = columns[: columns.index("row_count")]
        sum_columns = columns[len(self._grain) + 1 :]
        self._terms = {"row_count": "weight"} | {
            name: f"weight * {name}" for name in sum_columns
        }

    def rebuild(self, df: DataFrame) -> DataFrame:
        """Recompute all totals from ``df`` and return the stored result."""
        return self.table.replace(self._summed(self._as_terms(with_weight(df))))

    def after(self, delta_df: DataFrame, work_dir: StoragePath) -> DataFrame:
        """Return all totals for the affected keys with the delta applied. Counts may be zero."""
        measures_df = self._as_terms(delta_df)
        existing_totals = self.table.read(
            matching=measures_df.select(self._key).distinct()
        )
        return materialize(
            self._summed(existing_totals.unionByName(measures_df)),
            work_dir / self._name,
        )

    def commit(self, totals: DataFrame) -> None:
        self.table.upsert(totals)

    def _as_terms(self, df: DataFrame) -> DataFrame:
        measure_exprs = [f"{expr} AS {name}" for name, expr in self._terms.items()]
        return df.dropna(subset=self._key).selectExpr(*self._grain, *measure_exprs)

    def _summed(self, measures_df: DataFrame) -> DataFrame:
        return measures_df.groupBy(self._grain).agg(
            *[F.sum(name).alias(name) for name in self._terms]
        )


class IncrementalViewStream(FolderStream):
    """A streaming job that keeps derived tables in sync with its upsert targets.

    Each delta must be applied exactly once, but the tables cannot be written in one transaction.
    Derived tables are therefore rebuilt whenever the last batch may be incomplete: at startup and
    after a failure. A retried batch then applies only the remaining changes.
    """

    _is_in_step = False

    @abstractmethod
    def rebuild(self) -> None:
        """Recompute the derived tables from scratch."""

    @abstractmethod
    def follow(self, work_dir: StoragePath, *pending_upserts: PendingUpsert) -> None:
        """Incrementally update the derived tables to reflect the pending upserts."""

    def catch_up(self) -> None:
        if not self._is_in_step:
            self.rebuild()
            self._is_in_step = True

    def apply(self, work_dir: StoragePath, *pending_upserts: PendingUpsert) -> None:
        self.catch_up()
        self._is_in_step = False
        self.follow(work_dir, *pending_upserts)
        run_concurrently(self.spark, [upsert.commit for upsert in pending_upserts])
        self._is_in_step = True
