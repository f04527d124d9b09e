"""Helpers for building small warehouses and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from quayside.crosscheck import sql_for
from quayside.schema import LANDED_AT, TABLES

LANDED = datetime(2025, 6, 30, 2, tzinfo=UTC)


def write_raw_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all nine raw tables. Omitted tables are empty and omitted data columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        raw_rows = [
            {LANDED_AT: LANDED}
            | {
                name: _as_text(value)
                for name, value in row.items()
                if value is not None
            }
            for row in rows_by_table.pop(table.name, [])
        ]
        arrow_table = pa.Table.from_pylist(raw_rows, to_arrow_schema(table.raw_schema))
        pq.write_table(arrow_table, folder / f"{table.raw_name}.parquet")
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(folder)


def write_feeds(folder: Path, files=(), pages=(), deliveries=()) -> str:
    """Archive CSV files (id, name, lines), pages (id, endpoint, time, body) and deliveries."""
    folder.mkdir(parents=True, exist_ok=True)
    int_type = pa.int64()
    string_type = pa.string()
    timestamp_type = pa.timestamp("us", "UTC")
    line_rows = [
        (file_id, line_no, name, LANDED, line)
        for file_id, name, content in files
        for line_no, line in enumerate(content, 1)
        if line is not None
    ]

    def write_parquet(name: str, rows, **column_types: pa.DataType) -> None:
        arrow_table = pa.Table.from_pylist(
            records(" ".join(column_types), *rows), pa.schema(column_types)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")

    write_parquet(
        "csv_drop_lines",
        reversed(line_rows),
        file_id=int_type,
        line_no=int_type,
        file_name=string_type,
        dropped_at=timestamp_type,
        line_text=string_type,
    )
    write_parquet(
        "catalog_pages",
        pages,
        page_id=int_type,
        endpoint=string_type,
        fetched_at=timestamp_type,
        body=string_type,
    )
    write_parquet(
        "webhook_deliveries",
        deliveries,
        delivery_id=int_type,
        received_at=timestamp_type,
        payload=string_type,
    )
    return str(folder)


def write_files(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def write_inbox(
    folder: Path, payloads: dict[int, dict | str], received_at: datetime = LANDED
) -> str:
    """Write payloads, keyed by delivery ID, to a new JSONL file in a webhook inbox."""
    lines = [
        json.dumps(
            {
                "delivery_id": delivery_id,
                "received_at": received_at.isoformat(),
                "payload": payload if isinstance(payload, str) else json.dumps(payload),
            }
        )
        for delivery_id, payload in payloads.items()
    ]
    return write_files(folder, {f"{uuid4()}.jsonl": "\n".join(lines)} if lines else {})


def _as_text(value):
    return value if isinstance(value, datetime) else str(value)


def records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def collect_sorted_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as sorted tuples, with nulls last and timestamps in UTC."""
    return _sorted_rows((frame.select(*columns) if columns else frame).toArrow())


def get_physical_plan(frame: DataFrame) -> str:
    """Return the physical plan, which is the final plan if the DataFrame has been collected."""
    return frame._jdf.queryExecution().executedPlan().toString()


def shuffled_scans(frame: DataFrame) -> list[str]:
    """Return the physical plan lines for FileScan nodes that have an Exchange ancestor."""
    scans, ancestors = [], []
    for line in get_physical_plan(frame).splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = [node for node in ancestors if node[0] < depth]
        if "FileScan" in line and any("Exchange" in text for _, text in ancestors):
            scans.append(line)
        ancestors.append((depth, line))
    return scans


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite files with null bytes so that any job reading them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def assert_matches_sql(
    result_df: DataFrame, query_name: str, folder: str | Path
) -> int:
    """Assert that a result matches the named DuckDB reference query and return its row count."""
    return assert_matches_query(result_df, sql_for(query_name), folder)


def assert_matches_query(result_df: DataFrame, sql: str, folder: str | Path) -> int:
    """Assert that column names, types and rows match a DuckDB query and return the row count."""
    with duckdb.connect() as connection:
        for file in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        expected_table = pa.table(connection.sql(sql))
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in from_arrow_schema(expected_table.schema)
    }
    assert dict(result_df.dtypes) == expected_types
    actual = collect_sorted_rows(result_df)
    expected = _sorted_rows(expected_table.select(result_df.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        assert row == expected_row or all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    return len(actual)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-10, abs_tol=1e-10)
    return one == other
