"""Merge-on-read tables for upserts: a snapshot bucketed by key, plus the patches appended since.

A load appends patches without reading existing data. Readers join them to the bucketed *snapshot*
without shuffling it, and ``fold`` compacts the table by writing that join as the next snapshot.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Mapping
from functools import cache
from threading import Lock
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from quayside.operators.sizing import (
    choose_join_hint,
    with_join_hint,
    estimate_task_count,
)
from quayside.operators.upsert import LOAD_IDS, PATCH_NO, JoinHints, UpsertRule
from quayside.sources.files import StoragePath, parquet_scan_sql
from quayside.sources.scratch import materialize, temporary_folder
from quayside.sources.tables import GLOB_PATHS_OPTION, MissingTableError
from quayside.sources.versions import VersionedFolder

BUCKET_BYTES = 128 << 20
MONTH = "_month"

# As in a shuffle, small tables split down to this size for parallelism. The maximum is Spark's.
_MIN_BUCKET_BYTES = 1 << 20
_MAX_BUCKETS = 100_000
# Implausible dates share one partition, so dirty keys cannot inflate the partition count.
_MONTH_PARTITION_SQL = (
    r"if({0} RLIKE r'^(19|20)\d\d-(0[1-9]|1[0-2])', left({0}, 7), 'other')"
)
_CATALOG_LOCK = Lock()


class TableState(NamedTuple):
    """A table's snapshot (``copy``), pending patches, and last write's number and label, if any."""

    copy: StoragePath | None = None
    buckets: int = 0
    patches: tuple[StoragePath, ...] = ()
    number: int = 0
    label: str = ""


class KeyedTable:
    """A merge-on-read table at ``path``. It starts from ``initial``, which allows zero-copy clones.

    Spark tracks bucketing only in its catalog, so each snapshot is an external table in the schema
    from ``get_snapshot_schema``. If ``get_view_name`` is set, a view is updated after every write.
    """

    def __init__(
        self,
        path: StoragePath,
        rule: UpsertRule,
        initial: TableState,
        get_view_name: Callable[[], str] | None,
        get_snapshot_schema: Callable[[], str],
        bucket_bytes: int,
    ):
        self.rule = rule
        self._key = list(rule.key)
        self._bucket_bytes = bucket_bytes
        self._spark = path.spark
        self._folder = VersionedFolder(path)
        self._initial = initial
        self._catalog_name = get_view_name
        self._copies_schema = get_snapshot_schema
        self._size_of, self._entered = cache(StoragePath.size), cache(self._enter)
        self._in_view: TableState | None = None

    def state(self) -> TableState:
        state, patches = self._initial, []
        for version_no, kind, path in self._folder.published():
            version_type, label, *layout = kind.split("_")
            if version_type == "rows":
                state = TableState(path, int(layout[0]), (), version_no, label)
                break
            patches.insert(0, (path, version_no, label))
        for path, version_no, label in patches:
            state = state._replace(
                patches=(*state.patches, path), number=version_no, label=label
            )
        return state

    def version(self) -> str:
        """Return a version string that changes on every write, but not on compaction."""
        return f"{self._initial.label} {self.state().label}"

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current table, optionally filtered to the keys in ``matching``."""
        state = self._existing_state()
        inputs = self._parts(state, matching)
        if matching is not None:
            keys_df = (
                matching.repartition(state.buckets, *self._key)
                if state.buckets
                else matching
            )
            keys_df = with_join_hint(keys_df)
            inputs = {
                name: df.join(keys_df, self._key, "left_semi")
                for name, df in inputs.items()
            }
        df = (
            self._spark.sql(self._sql(state), **inputs)
            if state.patches
            else inputs["stored"]
        )
        return df.drop(MONTH)

    def absent_keys(self, keys_df: DataFrame, state: TableState) -> DataFrame:
        """Return the keys in ``keys_df`` not yet written as of ``state``. Reads only key columns."""
        for existing_df in self._parts(state, keys_df).values():
            keys_df = keys_df.join(
                with_join_hint(existing_df.select(self._key)), self._key, "left_anti"
            )
        return keys_df

    def create(self) -> None:
        """Publish an empty snapshot with no label or buckets if the table does not exist."""
        if not self.state().copy:
            with self._folder.new_version("rows__0"):
                pass
            self.publish_view()

    def upsert(self, patches_df: DataFrame, label: str | None = None) -> DataFrame:
        """Append patches and return their keys. Skip the write if a pending patch has ``label``."""
        self.create()
        kind = f"patch_{label or uuid4().hex}"
        version_no = self._next_number()
        path = next(
            (path for path in self.state().patches if str(path).endswith(kind)), None
        )
        if not path:
            with self._folder.new_version(kind, version_no) as path:
                versioned_df = patches_df.withColumn(PATCH_NO, F.lit(version_no))
                self._writer(versioned_df).mode("append").parquet(str(path))
                # An empty write creates no partitions, but a view needs a file to infer the schema.
                if self.rule.dated_by and not any(
                    MONTH in name for name in path.names()
                ):
                    versioned_df.limit(0).write.parquet(f"{path}/{MONTH}=other")
        self.publish_view()
        return self._scan(self.rule.patch_columns, path).select(self._key)

    def replace(self, df: DataFrame, expected_bytes: int | None = None) -> DataFrame:
        """Overwrite the table with ``df``, first staging it to measure its size if unknown."""
        if expected_bytes is None:
            with temporary_folder(self._spark) as work_dir:
                return self.replace(materialize(df, work_dir / "rows"), work_dir.size())
        num_buckets = self.buckets_for(expected_bytes)
        df = df.repartition(num_buckets, *self._key)
        self._write_copy(df, num_buckets, self._next_number(), uuid4().hex)
        return self.read()

    def fold(self) -> None:
        """Compact patches into a new snapshot, bucket by bucket. Unbucketed extracts get bucketed.

        The snapshot reuses its last patch's version number, so a stream can append concurrently.
        """
        state = self.state()
        if state.patches or (state.label and not state.buckets):
            merged_df = self._spark.sql(
                self._sql(state, by_bucket=True), **self._parts(state)
            )
            self._write_copy(
                merged_df, self._fitting_buckets(state), state.number, state.label
            )

    def publish_view(self) -> str | None:
        """Update the catalog view, if configured, to the current state and return its name."""
        view_name = self._catalog_name and self._catalog_name()
        if view_name and (state := self._existing_state()) != self._in_view:
            snapshot_table = self._entered(state.copy, state.buckets)
            query = self._sql(state).format(
                stored=snapshot_table, patches=parquet_scan_sql(state.patches)
            )
            columns = ", ".join(
                column for column in self.rule.columns if column != LOAD_IDS
            )
            self._spark.sql(
                f"CREATE OR REPLACE VIEW {view_name} AS SELECT {columns} FROM ({query})"
            )
            self._in_view = state
        return view_name

    def buckets_for(self, size_bytes: int) -> int:
        """Return the bucket count for a snapshot of the given size."""
        shuffle_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        target_buckets = max(
            size_bytes / self._bucket_bytes,
            min(size_bytes / _MIN_BUCKET_BYTES, shuffle_partitions),
            1,
        )
        return min(math.ceil(target_buckets), _MAX_BUCKETS)

    def _existing_state(self) -> TableState:
        if (state := self.state()).copy is None:
            raise MissingTableError(f"no table at {self._folder.path}")
        return state

    def _next_number(self) -> int:
        return max(self._folder.next_number(), self._initial.number + 1)

    def _sql(self, state: TableState, by_bucket: bool = False) -> str:
        """Build the merge query template. The snapshot is shuffled only if it needs rebucketing."""
        snapshot_sql, patches_sql, num_partitions = "{stored}", "{patches}", None
        if by_bucket or (state.buckets and state.patches):
            num_partitions = self._fitting_buckets(state)
            snapshot_sql = (
                self._dealt(snapshot_sql, num_partitions)
                if num_partitions != state.buckets
                else snapshot_sql
            )
            # A sort-merge join preserves one task per bucket, which a broadcast join would not.
            snapshot_sql = (
                _with_hint(snapshot_sql, "MERGE(hinted)")
                if by_bucket and state.patches
                else snapshot_sql
            )
        if not state.patches:
            return f"SELECT * FROM {snapshot_sql}"
        sizes = sum(map(self._size_of, state.patches)), self._size_of(state.copy)
        num_partitions = num_partitions or estimate_task_count(self._spark, sum(sizes))
        hints = (
            []
            if by_bucket
            else [choose_join_hint(self._spark, size, num_partitions) for size in sizes]
        )
        query = self.rule.sql(
            len(state.patches) > 1, JoinHints(*hints, whole_table=by_bucket)
        )
        return query.format(
            stored=snapshot_sql,
            patches=(
                self._dealt(patches_sql, num_partitions)
                if num_partitions
                else patches_sql
            ),
        )

    def _dealt(self, relation: str, num_partitions: int) -> str:
        return _with_hint(
            relation, f"REPARTITION({num_partitions}, {', '.join(self._key)})"
        )

    def _parts(
        self, state: TableState, keys_df: DataFrame | None = None
    ) -> dict[str, DataFrame]:
        """Read the snapshot (bucketed for joins) and patches, pruned to the months in ``keys_df``."""
        if state.buckets and (state.patches or keys_df is not None):
            inputs = {
                "stored": self._spark.table(self._entered(state.copy, state.buckets))
            }
        else:
            inputs = {"stored": self._scan(self.rule.columns, state.copy)}
        if state.patches:
            patch_columns = {**self.rule.patch_columns, PATCH_NO: "int"}
            inputs["patches"] = self._scan(patch_columns, *state.patches)
        if keys_df is not None and (
            partitioned := [name for name in inputs if MONTH in inputs[name].columns]
        ):
            months = (
                keys_df.selectExpr(_MONTH_PARTITION_SQL.format(self.rule.dated_by))
                .distinct()
                .collect()
            )
            partition_filter = F.col(MONTH).isin([month for (month,) in months])
            inputs |= {
                name: inputs[name].filter(partition_filter) for name in partitioned
            }
        return inputs

    def _scan(self, columns: Mapping[str, str], *paths: StoragePath) -> DataFrame:
        # This option lets Spark read month partitions under multiple root paths as one table.
        reader = self._spark.read.schema(_to_ddl(columns)).options(
            ignoreInvalidPartitionPaths=True
        )
        return reader.parquet(*[path.pattern for path in paths])

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partition_columns = (
            {MONTH: F.expr(_MONTH_PARTITION_SQL.format(self.rule.dated_by))}
            if self.rule.dated_by
            else {}
        )
        return df.withColumns(partition_columns).write.partitionBy(*partition_columns)

    def _enter(self, snapshot_path: StoragePath, num_buckets: int) -> str:
        """Register a snapshot in the catalog if needed, since a new session may not have it."""
        table_name = snapshot_table_name(self._copies_schema(), snapshot_path)
        is_partitioned = num_buckets and self.rule.dated_by
        key_sql = ", ".join(self._key)
        layout = f"PARTITIONED BY ({MONTH} string)" if is_partitioned else ""
        if num_buckets:
            layout += f" CLUSTERED BY ({key_sql}) SORTED BY ({key_sql}) INTO {num_buckets} BUCKETS"
        with _CATALOG_LOCK:
            self._spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table_name} ({_to_ddl(self.rule.columns)}) "
                f"USING parquet OPTIONS ({GLOB_PATHS_OPTION} false) {layout} LOCATION {snapshot_path.sql_literal()}"
            )
            self._spark.sql(
                f"{'REPAIR' if is_partitioned else 'REFRESH'} TABLE {table_name}"
            )
        return table_name

    def _write_copy(
        self, df: DataFrame, num_buckets: int, version_no: int, label: str
    ) -> None:
        writer = self._writer(df).bucketBy(num_buckets, self._key).sortBy(self._key)
        with self._folder.new_version(
            f"rows_{label}_{num_buckets}_{uuid4().hex[:8]}", version_no
        ) as path:
            writer = writer.options(path=path.absolute(), **{GLOB_PATHS_OPTION: False})
            writer.saveAsTable(
                snapshot_table_name(self._copies_schema(), path), "parquet"
            )
        self.publish_view()

    def _fitting_buckets(self, state: TableState) -> int:
        """Return the current bucket count, or a new one if buckets reach twice their target size."""
        size_bytes = sum(map(self._size_of, (state.copy, *state.patches)))
        is_within_limit = size_bytes < 2 * state.buckets * self._bucket_bytes
        return state.buckets if is_within_limit else self.buckets_for(size_bytes)


def snapshot_table_name(schema: str, snapshot_path: StoragePath) -> str:
    """Return the catalog table name for the snapshot at ``snapshot_path``."""
    return f"{schema}.copy_{hashlib.sha256(snapshot_path.absolute().encode()).hexdigest()[:24]}"


def _with_hint(relation: str, hint: str) -> str:
    return f"(SELECT /*+ {hint} */ * FROM {relation} AS hinted)"


def _to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
