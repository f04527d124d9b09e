"""The warehouse: a directory of tables organized into layers.

``raw`` holds ingested data as strings, ``marts`` the published models, ``live`` the tables
maintained by streaming jobs, ``quarantine`` the rows rejected by a build, and ``ops`` job metadata.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from functools import cache, partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.upsert import LOAD_IDS, UpsertRule, column_upsert_rule
from quayside.schema import SourceTable
from quayside.sources.files import StoragePath
from quayside.sources.keyed import BUCKET_BYTES, KeyedTable, TableState
from quayside.sources.scratch import session_folder
from quayside.sources.tables import StoredTable


class KeyedTableSpec(NamedTuple):
    """The layer, name and upsert rule that define a keyed table."""

    layer: str
    name: str
    rule: UpsertRule


class Warehouse:
    """Provides access to the tables under ``root``.

    A raw table that has not been written here falls back to ``origin``, or otherwise to the extract
    at ``<root>/<raw name>.parquet``. If ``schema_prefix`` is set, even to an empty string, every
    table is also registered in the session catalog under the schema ``<prefix><layer>``. Keyed
    tables are stored in buckets of roughly ``bucket_bytes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | StoragePath,
        origin: Warehouse | None = None,
        schema_prefix: str | None = None,
        bucket_bytes: int = BUCKET_BYTES,
    ):
        self.spark = spark
        self.root = StoragePath(spark, root)
        self.origin = origin
        self.schema_prefix = schema_prefix
        self.schema = cache(self._create_schema)
        self._bucket_bytes = bucket_bytes
        self._tables: dict[tuple[str, str], StoredTable] = {}
        self._keyed: dict[tuple[str, str], KeyedTable] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse scoped to the Spark application."""
        return cls(spark, session_folder(spark))

    @classmethod
    def sandbox(
        cls, spark: SparkSession, location: str, in_catalog: bool = False
    ) -> Warehouse:
        """Create a warehouse that starts from the raw tables at ``location`` and isolates writes."""
        prefix = f"sandbox_{uuid4().hex[:12]}_" if in_catalog else None
        return cls(spark, session_folder(spark), cls(spark, location), prefix)

    def table(self, layer: str, name: str) -> StoredTable:
        table = StoredTable(self.root / layer / name, self._catalog_name(layer, name))
        return self._tables.setdefault((layer, name), table)

    def mart(self, name: str) -> StoredTable:
        return self.table("marts", name)

    def keyed(
        self, spec: KeyedTableSpec, initial_state: TableState = TableState()
    ) -> KeyedTable:
        layer, name, rule = spec
        name_resolvers = self._catalog_name(layer, name), partial(self.schema, "copies")
        table = KeyedTable(
            self.root / layer / name,
            rule,
            initial_state,
            *name_resolvers,
            self._bucket_bytes,
        )
        return self._keyed.setdefault((layer, name), table)

    def raw(self, table: SourceTable) -> KeyedTable:
        """Return a raw table as stored, including the metadata column used by streaming jobs."""
        if cached_table := self._keyed.get(("raw", table.raw_name)):
            return cached_table
        initial_state = TableState()
        extract_path = self.root / f"{table.raw_name}.parquet"
        if self.origin:
            initial_state = self.origin.raw(table).state()
        elif extract_path.exists():
            initial_state = TableState(
                extract_path, label=f"extract{extract_path.modified_at()}"
            )
        return self.keyed(
            KeyedTableSpec("raw", table.raw_name, column_upsert_rule(table)),
            initial_state,
        )

    def read_raw(self, table: SourceTable) -> DataFrame:
        """Read a raw table's source columns and ``_landed_at``."""
        return self.raw(table).read().drop(LOAD_IDS)

    def raw_version(self, tables: Sequence[SourceTable]) -> str:
        """Return a hash that changes on every write to any of the given raw tables."""
        versions = "\n".join(self.raw(table).version() for table in tables)
        return hashlib.sha256(versions.encode()).hexdigest()

    def _create_schema(self, layer: str) -> str:
        """Create the catalog schema for ``layer`` if needed and return its quoted name."""
        if self.schema_prefix is None:
            return "default"
        name = f"`{self.schema_prefix}{layer}`"
        location = (self.root / layer).sql_literal()
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {location}")
        return name

    def _catalog_name(self, layer: str, name: str) -> Callable[[], str] | None:
        return (
            None
            if self.schema_prefix is None
            else lambda: f"{self.schema(layer)}.{name}"
        )
