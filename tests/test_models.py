"""Tests for the marts against hand-calculated values. Corrupted values are synthetic."""

import re
from datetime import date

import pytest
from pyspark.errors import PySparkException

from quayside.analytics.stock import inventory_rollforward
from quayside.models import kpis, queries
from quayside.models.lineage import read_models
from quayside.period import Horizon
from quayside.schema import SKUS
from tests.example import EXAMPLE
from tests.support import records, collect_sorted_rows, write_raw_tables


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_raw_tables(tmp_path_factory.mktemp("example"), **EXAMPLE)


def test_score_weights_are_configurable(spark, example):
    model_names = (
        "dim_supplier",
        "fct_shipments",
        "int_po_progress",
        "fct_quality_inspections",
    )
    weights = kpis.ScoreWeights(on_time=0, fill=100, quality=0, speed=0)
    scorecard_df = kpis.supplier_scorecard(
        *read_models(spark, example, *model_names), weights
    )
    assert collect_sorted_rows(scorecard_df, "composite_score") == [
        (0.0,),
        (0.0,),
        (70.0,),
    ]


def test_failed_cast_returns_null_unless_staging_is_strict(spark, tmp_path):
    events = records("event_id qty event_ts", ("e1", "12 pcs", None))
    warehouse_dir = write_raw_tables(tmp_path, material_flow_events=events)
    assert collect_sorted_rows(
        queries.stg_material_flow_events(spark, warehouse_dir), "qty"
    ) == [(None,)]
    with pytest.raises(PySparkException, match="raw_material_flow_events.qty"):
        queries.stg_material_flow_events(spark, warehouse_dir, strict=True).collect()


def test_unmet_demand_is_lost_not_backordered(spark, tmp_path):
    warehouse_dir = write_raw_tables(
        tmp_path,
        inventory_snapshots=records(
            "sku_id snapshot_date on_hand_qty daily_demand_qty",
            ("a", "2025-01-01", 10, 99),
            ("a", "2025-01-02", 77, 4),
            ("a", "2025-01-03", None, 8),
            ("a", "2025-01-04", 77, 3),
        ),
        shipment_lines=records(
            "shipment_line_id sku_id received_qty received_date",
            ("x", "a", 9, "2025-01-04"),
        ),
    )
    result_df = inventory_rollforward(
        spark, warehouse_dir, Horizon(date(2025, 1, 1), date(2025, 1, 6))
    )
    daily_rows = collect_sorted_rows(result_df, "stock_date", "balance_qty", "lost_qty")
    assert [row[1:] for row in daily_rows] == [(6, 0), (0, 2), (6, 0), (6, 0)]
