"""Versioned Parquet tables where every write is a full overwrite."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from quayside.operators.joins import null_safe_anti_join
from quayside.sources.files import StoragePath
from quayside.sources.versions import VersionedFolder

# Spark option that controls whether a table's location is interpreted as a glob pattern.
GLOB_PATHS_OPTION = "__globPaths__"


class MissingTableError(LookupError):
    """Raised when a table is read before anything has been written to it."""


class StoredTable:
    """A table at ``path``. If ``get_table_name`` is set, the catalog tracks its latest version."""

    def __init__(
        self, path: StoragePath, get_table_name: Callable[[], str] | None = None
    ):
        self._spark = path.spark
        self._folder = VersionedFolder(path)
        self._catalog_name = get_table_name
        self._schema = None

    def exists(self) -> bool:
        return any(self._folder.published())

    def location(self) -> StoragePath:
        """Return the Parquet folder of the latest published version."""
        latest_version = next(self._folder.published(), None)
        if not latest_version or latest_version.kind != "rows":
            raise MissingTableError(f"no plain table at {self._folder.path}")
        return latest_version.path

    def read(self) -> DataFrame:
        return self._spark.read.load(self.location().pattern, "parquet", self._schema)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame backed by the new version."""
        with self._folder.new_version("rows") as path:
            df.write.mode("append").parquet(str(path))
        self._schema = df.schema
        if self._catalog_name:
            table_name = self._catalog_name()
            location = f"LOCATION {path.sql_literal()}"
            if self._spark.catalog.tableExists(table_name):
                self._spark.sql(f"ALTER TABLE {table_name} SET {location}")
            else:
                schema_ddl = df.schema.toNullable().toDDL()
                options = f"OPTIONS ({GLOB_PATHS_OPTION} false)"
                self._spark.sql(
                    f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {options} {location}"
                )
        return self._spark.read.load(path.pattern, "parquet", self._schema)

    def merge(self, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Upsert ``df`` by key, rewriting the whole table. Intended for small tables."""
        if self.exists():
            df = null_safe_anti_join(self.read(), df, key_columns).unionByName(df)
        return self.replace(df.hint("rebalance"))
