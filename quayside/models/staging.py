"""Staging: the raw text tables with their types applied."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.functions.casts import try_cast_sql, strict_cast_sql
from quayside.schema import SourceTable


def stage(raw: DataFrame, table: SourceTable, strict: bool = False) -> DataFrame:
    """A raw table's source columns, typed. Unreadable text is null or, if ``strict``, an error.

    A row whose key is unreadable is left out, so that keys stay unique and non-null.
    """
    typed = raw.selectExpr(*_build_cast_expressions(table, strict))
    return (
        typed.filter(_key_not_null_sql(table)) if _typed_key_columns(table) else typed
    )


def staging_sql(source: str, table: SourceTable, strict: bool = False) -> str:
    """``stage`` as the text of a view over the catalog table ``source``."""
    columns = ", ".join(_build_cast_expressions(table, strict))
    return f"SELECT * FROM (SELECT {columns} FROM {source}) WHERE {_key_not_null_sql(table)}"


def cast_failure_sql(table: SourceTable, column: str) -> str:
    """SQL for whether a typed raw column holds text that staging cannot read."""
    return (
        f"{column} IS NOT NULL AND {try_cast_sql(table.kinds[column], column)} IS NULL"
    )


def find_cast_failures(raw: DataFrame, table: SourceTable) -> DataFrame:
    """One row per non-null value that staging cannot read, so that its source can be corrected."""
    unreadable = {
        column: cast_failure_sql(table, column) for column in table.typed_columns
    }
    findings = ", ".join(
        f"'{column}', '{table.kinds[column]}', if({test}, {column}, NULL)"
        for column, test in unreadable.items()
    )
    return raw.selectExpr(
        f"'{table.raw_name}' AS table_name",
        f"{row_key(table)} AS row_key",
        f"stack({len(unreadable)}, {findings}) AS (column_name, expected_kind, raw_value)",
    ).filter("raw_value IS NOT NULL")


def profile_typed_columns(staged: DataFrame, table: SourceTable) -> DataFrame:
    """Row count, null count and range of each typed column, from one scan."""
    profiles = ", ".join(
        f"""struct('{column}' AS column_name,
                   count(*) AS row_count,
                   count(*) - count({column}) AS null_count,
                   string(min({column})) AS min_value,
                   string(max({column})) AS max_value)"""
        for column in table.typed_columns
    )
    return staged.selectExpr(f"array({profiles}) AS profiles").selectExpr(
        f"'{table.view_name}' AS view_name", "inline(profiles)"
    )


def row_key(table: SourceTable) -> str:
    """SQL for a raw row's key as one text."""
    return f"concat_ws('|', {', '.join(table.key)})"


def _build_cast_expressions(table: SourceTable, strict: bool) -> list[str]:
    expressions = []
    for column, kind in table.kinds.items():
        value = (
            strict_cast_sql(kind, column, table.raw_name)
            if strict
            else try_cast_sql(kind, column)
        )
        if column in _typed_key_columns(table):
            # Behind a generator, the key is parsed once and not again for each filter on it.
            value = f"explode(array({value}))"
        expressions.append(f"{value} AS {column}")
    return expressions


def _typed_key_columns(table: SourceTable) -> list[str]:
    return [column for column in table.key if column in table.typed_columns]


def _key_not_null_sql(table: SourceTable) -> str:
    return (
        " AND ".join(f"{column} IS NOT NULL" for column in _typed_key_columns(table))
        or "true"
    )
