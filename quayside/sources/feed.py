"""Common representation of parsed feeds.

A feed consists of *loads*: CSV files, catalog pages or webhook deliveries. Each load is accepted or
rejected as a whole. Until it is mapped to a table's schema, a record is two parallel arrays, column
``names`` and string values (``texts``), plus the names of the columns that count as ``supplied``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quayside.operators.upsert import LOAD_ID, RECORD_NO, SUPPLIED, PRECEDENCE
from quayside.schema import TABLES, SourceTable
from quayside.sources.files import StoragePath
from quayside.sources.scratch import materialize


def field_text_sql(name_sql: str) -> str:
    """Return SQL for a record's string value in a column, or null if the column is missing."""
    return f"get(texts, int(array_position(names, {name_sql})) - 1)"


def json_record_sql(map_sql: str) -> tuple[str, str]:
    """Return SQL converting a JSON object to a record, reversed so the last duplicate key wins."""
    return (
        f"reverse(map_keys({map_sql})) AS names",
        f"reverse(map_values({map_sql})) AS texts",
    )


def _columns_by_table_sql(get_columns: Callable[[SourceTable], Sequence[str]]) -> str:
    cases = " ".join(
        f"WHEN '{table.raw_name}' THEN array({', '.join(map(repr, get_columns(table)))})"
        for table in TABLES
    )
    return f"CASE table_name {cases} END"


# SQL expressions over the ``table_name``, ``names`` and ``texts`` columns.
KEY_COLUMNS = _columns_by_table_sql(lambda table: table.key)
KEY_TEXTS = f"transform({KEY_COLUMNS}, name -> {field_text_sql('name')})"
HAS_NULL_KEY = f"exists({KEY_TEXTS}, text -> text IS NULL)"
UNKNOWN_COLUMNS = (
    f"array_except(names, {_columns_by_table_sql(lambda table: table.columns)})"
)
HAS_UNKNOWN_COLUMN = f"size({UNKNOWN_COLUMNS}) > 0"


class LoadCounts(NamedTuple):
    """Load and record counts for one feed and table."""

    loads_landed: int = 0
    loads_refused: int = 0
    records: int = 0


@dataclass(frozen=True)
class Feed:
    """A parsed and validated feed.

    ``loads`` has ``load_id``, ``table_name``, ``record_count`` and the rejection ``reason``, if
    any. ``accepted`` has the records of the valid loads: ``load_id``, ``table_name``,
    ``record_no``, ``names``, ``texts`` and ``supplied``. If ``takes_turns`` is set, a load never
    overwrites data written by a load with a higher ID, even one from an earlier run.
    """

    name: str
    tallies: Mapping[SourceTable, LoadCounts]
    loads: DataFrame
    accepted: DataFrame
    takes_turns: bool = False

    @classmethod
    def of(
        cls,
        name: str,
        tables: Sequence[SourceTable],
        loads_df: DataFrame,
        get_accepted_records: Callable[[DataFrame], DataFrame],
        work_dir: StoragePath,
    ) -> Feed:
        """Build a feed, materializing validated loads in ``work_dir`` and counting them in one pass."""
        observation = Observation()
        observed_df = loads_df.observe(
            observation,
            *[_load_counts_expr(table).alias(table.name) for table in tables],
        )
        loads_df = materialize(observed_df, work_dir / f"{name}_loads")
        metrics = observation.get
        counts_by_table = {table: LoadCounts(*metrics[table.name]) for table in tables}
        return cls(name, counts_by_table, loads_df, get_accepted_records(loads_df))

    def records(self, table: SourceTable) -> DataFrame:
        """Return the accepted records for ``table`` in the upsert input schema."""
        records_df = self.accepted.filter(f"table_name = '{table.raw_name}'")
        return map_to_source_columns(records_df, table, self.takes_turns)


def _load_counts_expr(table: SourceTable) -> Column:
    is_accepted = f"table_name = '{table.raw_name}' AND reason IS NULL"
    is_rejected = f"table_name = '{table.raw_name}' AND reason IS NOT NULL"
    record_count_sql = f"coalesce(sum(if({is_accepted}, record_count, 0)), 0)"
    return F.expr(
        f"array(count_if({is_accepted}), count_if({is_rejected}), {record_count_sql})"
    )


def map_to_source_columns(
    accepted_df: DataFrame, table: SourceTable, takes_turns: bool
) -> DataFrame:
    """Map each record's ``texts`` to the table's source columns by name."""
    return accepted_df.selectExpr(
        *[f"{field_text_sql(repr(column))} AS {column}" for column in table.columns],
        f"supplied AS {SUPPLIED}",
        f"load_id AS {LOAD_ID}",
        f"bigint(record_no) AS {RECORD_NO}",
        f"if({takes_turns}, load_id, NULL) AS {PRECEDENCE}",
    )


def refusals(feed_name: str, loads_df: DataFrame) -> DataFrame:
    """Return a feed's rejected loads with their rejection reasons."""
    return loads_df.filter("reason IS NOT NULL").selectExpr(
        f"'{feed_name}' AS feed", "load_id", "table_name", "reason"
    )
