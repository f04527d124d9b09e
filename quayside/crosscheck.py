"""DuckDB reference SQL for validating query results against a second engine.

Each ``sql/<name>.sql`` file beside the code holds one SELECT, written for clarity rather than
scale. It may reference the source tables and any other such file by name. ``{name ON cells}``
evaluates the query ``name`` against raw tables pivoted from the long-format ``cells`` relation,
which is how the reference SQL models ingestion.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from quayside.schema import LANDED_AT, TABLES, SourceTable


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def has_sql(name: str) -> bool:
    return name in _load_statements()


def sql_for(name: str) -> str:
    """Return self-contained SQL for the query ``name``, with its dependencies as CTEs."""
    return _with_source_ctes(name, _load_statements())


def with_source_ctes(select_sql: str) -> str:
    """Return self-contained SQL for an ad hoc SELECT, with its dependencies as CTEs."""
    return _with_source_ctes(
        "selected", _load_statements() | {"selected": select_sql.strip()}
    )


def _with_source_ctes(name: str, statements: dict[str, str]) -> str:
    ctes: dict[str, str] = {}

    def expand_macro(match: re.Match) -> str:
        query_name, cells_table = match.groups()
        add_cte(cells_table)
        raw_tables = {
            table.raw_name: _pivot_cells_sql(table, cells_table) for table in TABLES
        }
        other_queries = {
            source: sql for source, sql in statements.items() if source != cells_table
        }
        return f"({_with_source_ctes(query_name, other_queries | raw_tables)})"

    def add_cte(source: str) -> None:
        if source in statements and source not in ctes:
            for upstream in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements[source]):
                add_cte(upstream)
            ctes[source] = re.sub(
                r"\{(\w+) ON (\w+)\}", expand_macro, statements[source]
            )

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{source} AS (\n{sql}\n)" for source, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _pivot_cells_sql(table: SourceTable, cells_table: str) -> str:
    columns = ", ".join(
        f"max(value) FILTER (column_name = '{column}') AS {column}"
        for column in table.columns
    )
    return (
        f"SELECT {columns}, arg_max({LANDED_AT}, feed_no) AS {LANDED_AT} FROM {cells_table} "
        f"WHERE table_name = '{table.raw_name}' GROUP BY row_key"
    )
