"""Schemas, primary keys and foreign keys for the nine source tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql.types import StringType, StructField, StructType, TimestampType

LANDED_AT = "_landed_at"


class ColumnType(StrEnum):
    """The logical type of a raw string column."""

    TEXT = "text"
    INT = "int"
    MONEY = "money"
    DATE = "date"
    FLAG = "flag"


@dataclass(frozen=True, eq=False)
class SourceTable:
    """A source table, ingested as strings into ``raw_name`` and cast in the ``view_name`` view."""

    name: str
    key: tuple[str, ...]
    kinds: Mapping[str, ColumnType]

    def __repr__(self) -> str:
        return self.name

    @property
    def raw_name(self) -> str:
        return f"raw_{self.name}"

    @property
    def view_name(self) -> str:
        return f"stg_{self.name}"

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def columns(self) -> list[str]:
        return list(self.kinds)

    @property
    def value_columns(self) -> list[str]:
        return [column for column in self.kinds if column not in self.key]

    @property
    def typed_columns(self) -> list[str]:
        return [
            column
            for column, dtype in self.kinds.items()
            if dtype is not ColumnType.TEXT
        ]

    @property
    def text_schema(self) -> StructType:
        return StructType([StructField(column, StringType()) for column in self.kinds])

    @property
    def raw_schema(self) -> StructType:
        return self.text_schema.add(LANDED_AT, TimestampType())


SUPPLIERS = SourceTable(
    "suppliers",
    key=("supplier_id",),
    kinds={
        "supplier_id": ColumnType.TEXT,
        "supplier_name": ColumnType.TEXT,
        "country": ColumnType.TEXT,
        "tier": ColumnType.TEXT,
        "category": ColumnType.TEXT,
        "promised_lead_time_days": ColumnType.INT,
        "onboarded_date": ColumnType.DATE,
    },
)
SKUS = SourceTable(
    "skus",
    key=("sku_id",),
    kinds={
        "sku_id": ColumnType.TEXT,
        "description": ColumnType.TEXT,
        "category": ColumnType.TEXT,
        "primary_supplier_id": ColumnType.TEXT,
        "unit_cost": ColumnType.MONEY,
        "unit_of_measure": ColumnType.TEXT,
        "abc_class": ColumnType.TEXT,
    },
)
ORDERS = SourceTable(
    "purchase_orders",
    key=("po_id",),
    kinds={
        "po_id": ColumnType.TEXT,
        "supplier_id": ColumnType.TEXT,
        "order_date": ColumnType.DATE,
        "promised_date": ColumnType.DATE,
        "status": ColumnType.TEXT,
    },
)
ORDER_LINES = SourceTable(
    "purchase_order_lines",
    key=("po_line_id",),
    kinds={
        "po_line_id": ColumnType.TEXT,
        "po_id": ColumnType.TEXT,
        "sku_id": ColumnType.TEXT,
        "ordered_qty": ColumnType.INT,
        "unit_price": ColumnType.MONEY,
    },
)
SHIPMENTS = SourceTable(
    "shipments",
    key=("shipment_id",),
    kinds={
        "shipment_id": ColumnType.TEXT,
        "po_id": ColumnType.TEXT,
        "carrier": ColumnType.TEXT,
        "ship_date": ColumnType.DATE,
        "received_date": ColumnType.DATE,
    },
)
SHIPMENT_LINES = SourceTable(
    "shipment_lines",
    key=("shipment_line_id",),
    kinds={
        "shipment_line_id": ColumnType.TEXT,
        "shipment_id": ColumnType.TEXT,
        "po_line_id": ColumnType.TEXT,
        "sku_id": ColumnType.TEXT,
        "shipped_qty": ColumnType.INT,
        "received_qty": ColumnType.INT,
        "received_date": ColumnType.DATE,
    },
)
INSPECTIONS = SourceTable(
    "quality_inspections",
    key=("inspection_id",),
    kinds={
        "inspection_id": ColumnType.TEXT,
        "shipment_line_id": ColumnType.TEXT,
        "sku_id": ColumnType.TEXT,
        "inspection_date": ColumnType.DATE,
        "inspected_qty": ColumnType.INT,
        "defect_qty": ColumnType.INT,
        "disposition": ColumnType.TEXT,
    },
)
SNAPSHOTS = SourceTable(
    "inventory_snapshots",
    key=("sku_id", "snapshot_date"),
    kinds={
        "snapshot_date": ColumnType.DATE,
        "sku_id": ColumnType.TEXT,
        "on_hand_qty": ColumnType.INT,
        "daily_demand_qty": ColumnType.INT,
        "in_stockout": ColumnType.FLAG,
    },
)
EVENTS = SourceTable(
    "material_flow_events",
    key=("event_id",),
    kinds={
        "event_id": ColumnType.TEXT,
        "event_type": ColumnType.TEXT,
        "sku_id": ColumnType.TEXT,
        "qty": ColumnType.INT,
        "event_ts": ColumnType.DATE,
        "reference_type": ColumnType.TEXT,
        "reference_id": ColumnType.TEXT,
    },
)

# Tables grouped by the source system that delivers them.
DOMAINS = {
    "reference": (SUPPLIERS, SKUS),
    "procurement": (ORDERS, ORDER_LINES, SHIPMENTS, SHIPMENT_LINES, INSPECTIONS),
    "inventory": (SNAPSHOTS, EVENTS),
}
TABLES = tuple(table for tables in DOMAINS.values() for table in tables)

# The stages of a stock movement, inbound then outbound.
EVENT_TYPES = ("received", "putaway", "picked", "shipped")


class ForeignKey(NamedTuple):
    """A reference from ``child.column`` to the key of ``parent``. Not enforced at ingestion."""

    child: SourceTable
    column: str
    parent: SourceTable


FOREIGN_KEYS = (
    ForeignKey(SKUS, "primary_supplier_id", SUPPLIERS),
    ForeignKey(ORDERS, "supplier_id", SUPPLIERS),
    ForeignKey(ORDER_LINES, "po_id", ORDERS),
    ForeignKey(ORDER_LINES, "sku_id", SKUS),
    ForeignKey(SHIPMENTS, "po_id", ORDERS),
    ForeignKey(SHIPMENT_LINES, "shipment_id", SHIPMENTS),
    ForeignKey(SHIPMENT_LINES, "po_line_id", ORDER_LINES),
    ForeignKey(SHIPMENT_LINES, "sku_id", SKUS),
    ForeignKey(INSPECTIONS, "shipment_line_id", SHIPMENT_LINES),
    ForeignKey(INSPECTIONS, "sku_id", SKUS),
    ForeignKey(SNAPSHOTS, "sku_id", SKUS),
    ForeignKey(EVENTS, "sku_id", SKUS),
)
