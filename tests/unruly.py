"""Generate a small random dataset with frequent nulls, ties, orphan records and malformed text.

All values, including the deliberately corrupted ones, are synthetic test data.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from quayside.schema import (
    EVENT_TYPES,
    EVENTS,
    SKUS,
    SNAPSHOTS,
    SUPPLIERS,
    TABLES,
    ColumnType,
)
from tests.support import write_feeds, write_raw_tables

KEY_COUNTS = {
    "supplier_id": 12,
    "sku_id": 14,
    "po_id": 70,
    "po_line_id": 150,
    "shipment_id": 120,
    "shipment_line_id": 260,
    "inspection_id": 150,
    "event_id": 300,
}
CATEGORICAL_VALUES = {
    "tier": ["strategic", "approved", "Approved"],
    "category": ["seals", "crates, pallets"],
    "abc_class": ["A", "B", "C"],
    "status": ["open", "open", "closed", "Closed", "cancelled"],
    "carrier": ["rail", "road", "K1"],
    "disposition": ["accept", "rework", "reject"],
    "event_type": [*EVENT_TYPES, "Received"],
    "reference_type": ["shipment", "shipment", "webhook"],
    "reference_id": ["K1", "K2", "K3"],
}
EDGE_CASE_IDS = ["", " K1", "k1", "#K", 'K,"1', "K|2", "\U0001f4e6", "Ｋ"]
EDGE_CASE_TEXT = {
    ColumnType.TEXT: [
        "",
        " padded ",
        'a "b", c\\',
        "two\nlines",
        "cr\r\nlf",
        '"',
        "\\N",
        "null",
    ],
    ColumnType.INT: [
        "",
        "n/a",
        " 7 ",
        "+3",
        "-4",
        "0",
        "3.5",
        "1e3",
        "7\t",
        "2147483647",
        "2147483648",
    ],
    ColumnType.MONEY: [
        "",
        "1,5",
        " 2.345",
        "-0.005",
        "9999999999.99",
        "9999999999.995",
        ".5",
        "7",
    ],
    ColumnType.DATE: [
        *["", "2025-02-30", "2025-03", "2025-6-1 x", "0000-01-01"],
        *["0001-01-01", "2024-12-31", "2025-07-20", "9999-01-01"],
    ],
    ColumnType.FLAG: ["", " ON", "No ", "?", "1", "f"],
}


def write_dirty_data(folder: Path, seed: int) -> str:
    generator = _DirtyDataGenerator(seed)
    write_raw_tables(
        folder, **{table.name: generator.raw_rows(table) for table in TABLES}
    )
    return write_feeds(
        folder, generator.files(), generator.pages(), generator.deliveries()
    )


class _DirtyDataGenerator(random.Random):
    def ids(self, column: str) -> list[str]:
        return [f"K{index}" for index in range(KEY_COUNTS[column])] + EDGE_CASE_IDS

    def value(self, table, column: str) -> str | None:
        column_type = table.kinds[column]
        key_column = column.removeprefix("primary_")
        if column not in table.key and self.random() < 0.05:
            return None
        if key_column in KEY_COUNTS:
            return "K1" if self.random() < 0.15 else self.choice(self.ids(key_column))
        if self.random() < 0.08:
            return self.choice(EDGE_CASE_TEXT[column_type])
        return {
            ColumnType.TEXT: self.choice(
                CATEGORICAL_VALUES.get(column, ["plain", "Zébra 工房"])
            ),
            ColumnType.INT: str(self.choice([0, 1, 2, 5, 8, 20, 40])),
            ColumnType.MONEY: f"{self.randrange(5000) / 100:.2f}",
            ColumnType.DATE: str(
                date(2025, 7, 4) - timedelta(days=self.randrange(110))
            ),
            ColumnType.FLAG: self.choice(["true", "false"]),
        }[column_type]

    def row(self, table, columns=None) -> dict:
        return {
            column: self.value(table, column) for column in columns or table.columns
        }

    def some_columns(self, table) -> list[str]:
        count = self.choice([0, 2, *[len(table.value_columns)] * 3])
        columns = [*table.key, *self.sample(table.value_columns, count)]
        return self.sample(columns, len(columns))

    def raw_rows(self, table) -> list[dict]:
        if table is SNAPSHOTS:
            keys = [
                (sku, day)
                for index, sku in enumerate(self.ids("sku_id"))
                for day in EDGE_CASE_TEXT[ColumnType.DATE][:index]
                + [
                    str(date(2025, 6, 30) - timedelta(days=days_ago))
                    for days_ago in range(index, 70)
                ]
            ]
        else:
            keys = [(key,) for key in self.ids(table.key[0])]
        return [
            self.row(table)
            | dict(zip(table.key, key))
            | {"_landed_at": self.moment(27, 72)}
            for key in keys
            if self.random() < 0.9
        ]

    def moment(self, day: int, window_hours: int) -> datetime:
        half_hours = self.randrange(2 * window_hours)
        return datetime(2025, 6, day, tzinfo=UTC) + timedelta(minutes=30 * half_hours)

    def files(self) -> list[tuple]:
        files = [
            (1, "doors.csv", ["door", "7"]),
            (2, "skus.csv", ["# nothing tonight"]),
        ]
        for table in [
            table for table in TABLES * 4 if table.name != "quality_inspections"
        ]:
            columns = self.some_columns(table)
            lines = [
                self.line(self.row(table, columns)) for _ in range(self.randrange(25))
            ]
            header = ",".join(columns) + self.choice(
                [""] * 8 + [",extra", f",{columns[0]}"]
            )
            preamble = self.choice(
                [[], ["# banner"], ["# banner", ""], [""], ["#", "# again"]]
            )
            files.append((len(files) * 7, table.file_name, [*preamble, header, *lines]))
        return files

    def line(self, row: dict) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(row.values())
        line = buffer.getvalue().replace("\n", " ")
        malformed_lines = ["", line + ",surplus", line[: len(line) // 2], line + '"']
        return self.choice([line] * 30 + malformed_lines)

    def pages(self) -> list[tuple]:
        pages = []
        for page_id in range(60):
            table = self.choice([SUPPLIERS, SUPPLIERS, SKUS])
            columns = self.some_columns(table)
            rows = [
                self.spoil(self.row(table, columns)) for _ in range(self.randrange(6))
            ]
            endpoint = self.choice([table.name] * 15 + ["Suppliers"])
            pages.append((page_id, endpoint, self.moment(1, 500), self.json_text(rows)))
        return pages

    def deliveries(self) -> list[tuple]:
        delivery_log = []
        for delivery_id in range(700):
            event = self.spoil(self.row(EVENTS, self.some_columns(EVENTS)))
            timestamp = self.moment(self.choice([10, 20]), 120)
            delivery_log += [
                (delivery_id, timestamp, self.json_text(event))
            ] * self.choice([1] * 9 + [2])
        return self.sample(delivery_log, len(delivery_log))

    def spoil(self, row: dict) -> dict:
        first_column = next(iter(row))
        corruptions = [
            {"extra": "x"},
            {"_landed_at": "then"},
            {first_column: None},
            {first_column: 7},
            {first_column: [1]},
        ]
        return self.choice(
            [row] * 50
            + [row | corruption for corruption in corruptions]
            + [{}, {first_column: row[first_column]}]
        )

    def json_text(self, value) -> str | None:
        text = json.dumps(
            value, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        return self.choice(
            [text] * 50 + [None, text[:-2], "ping", f"[{text}]", text + " x"]
        )
