"""Model definitions, dependencies and lineage tracking."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from quayside.models import dimensions, facts, kpis
from quayside.models.staging import stage
from quayside.period import Horizon
from quayside.schema import TABLES, SourceTable
from quayside.sources.warehouse import Warehouse

STAGING_VIEWS = {table.view_name: table for table in TABLES}

# Model name -> (transform function, *input model names).
_MODEL_DEFINITIONS = {
    "int_line_receipts": (
        facts.lines_with_receipts,
        "stg_purchase_order_lines",
        "stg_shipment_lines",
    ),
    "int_po_line_fulfillment": (
        facts.line_fulfillment,
        "int_line_receipts",
        "stg_purchase_orders",
    ),
    "int_po_progress": (
        facts.order_progress,
        "int_line_receipts",
        "stg_purchase_orders",
    ),
    "int_po_cycle": (facts.order_cycle, "int_po_progress"),
    "int_inspection_quality": (
        facts.attributed_inspections,
        "stg_quality_inspections",
        "stg_skus",
    ),
    "int_inventory_daily": (facts.daily_supply, "stg_inventory_snapshots"),
    "dim_supplier": (dimensions.supplier_dimension, "stg_suppliers", "stg_skus"),
    "dim_sku": (dimensions.sku_dimension, "stg_skus", "stg_suppliers"),
    "fct_purchase_order_lines": (facts.order_line_fact, "int_po_line_fulfillment"),
    "fct_shipments": (facts.shipment_fact, "stg_shipments", "stg_purchase_orders"),
    "fct_quality_inspections": (facts.inspection_fact, "int_inspection_quality"),
    "fct_inventory_daily": (facts.inventory_fact, "stg_inventory_snapshots"),
    "kpi_supplier_scorecard": (
        kpis.supplier_scorecard,
        "stg_suppliers",
        "fct_shipments",
        "int_po_progress",
        "fct_quality_inspections",
    ),
    "kpi_supplier_monthly": (
        kpis.supplier_months,
        "fct_shipments",
        "fct_purchase_order_lines",
        "fct_quality_inspections",
    ),
    "kpi_sku_inventory": (kpis.sku_inventory, "fct_inventory_daily", "stg_skus"),
}

# Models that a build materializes, grouped into independent branches. Within a branch, each layer
# depends on the previous one.
BUILD_BRANCHES = (
    (("dim_supplier", "dim_sku"),),
    (("fct_inventory_daily",), ("kpi_sku_inventory",)),
    (
        ("int_line_receipts", "fct_shipments", "fct_quality_inspections"),
        ("fct_purchase_order_lines", "kpi_supplier_scorecard"),
        ("kpi_supplier_monthly",),
    ),
)
MARTS = tuple(name for name in _MODEL_DEFINITIONS if not name.startswith("int_"))

# Sort column for each fact table's files. Sorting lets date filters skip most Parquet pages, without
# a shuffle or a partition directory for every date that can appear in dirty data.
FACT_DATE_COLUMNS = {
    "fct_purchase_order_lines": "order_date",
    "fct_shipments": "received_date",
    "fct_quality_inspections": "inspection_date",
    "fct_inventory_daily": "snapshot_date",
}

_LINEAGE_MARKER_PREFIX = "_BUILT_FROM_"


def upstream(name: str) -> set[str]:
    """Return the names of a model and all its transitive dependencies."""
    dependencies = _MODEL_DEFINITIONS[name][1:] if name in _MODEL_DEFINITIONS else ()
    return {name}.union(*map(upstream, dependencies))


def get_source_tables(name: str) -> list[SourceTable]:
    """Return the raw tables that a model depends on."""
    return [table for table in TABLES if table.view_name in upstream(name)]


class ModelRegistry:
    """Provides a warehouse's models by name, as lazy DataFrames over its raw tables.

    A mart is read from its materialized table if it was published through this registry, or if its
    raw tables are unchanged since it was built. This also applies when downstream models read it.
    """

    def __init__(self, warehouse: Warehouse, strict: bool = False):
        self.warehouse = warehouse
        self._strict = strict
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def at(
        cls, spark: SparkSession, location: str, strict: bool = False
    ) -> ModelRegistry:
        return cls(Warehouse(spark, location), strict)

    @classmethod
    def in_sandbox(cls, spark: SparkSession, location: str) -> ModelRegistry:
        """Create a registry that reads from ``location`` but publishes to a sandbox."""
        return cls(Warehouse.sandbox(spark, location))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            is_materialized = name in MARTS and self.is_current(name)
            df = (
                self.warehouse.mart(name).read()
                if is_materialized
                else self._define(name)
            )
            self._frames[name] = df
        return self._frames[name]

    def during(self, horizon: Horizon, view_name: str, day: str) -> DataFrame:
        """Filter a staging view to the horizon on column ``day``, using predicate pushdown."""
        table = STAGING_VIEWS[view_name]
        raw_df = self.warehouse.raw(table).read().filter(horizon.may_contain(day))
        return stage(raw_df, table, self._strict).filter(horizon.contains(day))

    def use(self, overrides: Iterable[tuple[str, DataFrame]]) -> None:
        """Override models with the given DataFrames, such as published views or stored marts."""
        self._frames.update(overrides)

    def publish(self, name: str) -> DataFrame:
        """Rebuild a mart, overwrite its table and return the materialized result."""
        df = self._define(name)
        if name in FACT_DATE_COLUMNS:
            df = df.sortWithinPartitions(FACT_DATE_COLUMNS[name])
        self._frames[name] = self.warehouse.mart(name).replace(df)
        return self._frames[name]

    def source_version(self, mart: str) -> str:
        return self.warehouse.raw_version(get_source_tables(mart))

    def mark_built(self, mart: str, source_version: str) -> None:
        """Write a marker file in the mart's directory recording the source version it was built from."""
        (
            self.warehouse.mart(mart).location()
            / f"{_LINEAGE_MARKER_PREFIX}{source_version}"
        ).touch()

    def is_current(self, mart: str) -> bool:
        """Return whether a mart exists and its lineage marker matches the current source version."""
        table = self.warehouse.mart(mart)
        if not table.exists():
            return False
        return (
            table.location() / f"{_LINEAGE_MARKER_PREFIX}{self.source_version(mart)}"
        ).exists()

    def _define(self, name: str) -> DataFrame:
        if table := STAGING_VIEWS.get(name):
            return stage(self.warehouse.raw(table).read(), table, self._strict)
        transform, *dependencies = _MODEL_DEFINITIONS[name]
        return transform(*[self[model] for model in dependencies])


def read_models(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    """Return the named models from the warehouse at ``location``, in the order given."""
    registry = ModelRegistry.at(spark, location)
    return [registry[name] for name in names]
