"""Tests for physical plans when no table is small enough to broadcast."""

import re
from collections import Counter
from datetime import date
from types import SimpleNamespace

import pytest

from quayside.models.lineage import FACT_DATE_COLUMNS, MARTS, ModelRegistry
from quayside.period import Horizon
from quayside.reports import discover_queries
from tests.support import get_physical_plan


@pytest.fixture
def plan(spark, unruly_data, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )

    def get_plan(name: str, **options) -> str:
        if name in MARTS:
            return get_physical_plan(ModelRegistry.at(spark, unruly_data)[name])
        return get_physical_plan(
            discover_queries()[name](spark, unruly_data, **options)
        )

    return get_plan


@pytest.mark.parametrize("name", MARTS)
def test_marts_avoid_broadcast_single_partition_and_cartesian_product(plan, name):
    assert not re.search("Broadcast|SinglePartition|Cartesian", plan(name))


def test_scorecard_scans_only_order_headers_twice(plan):
    assert Counter(
        re.findall(r"/raw_(\w+)\.parquet", plan("kpi_supplier_scorecard"))
    ) == {
        "suppliers": 1,
        "skus": 1,
        "purchase_orders": 2,
        "purchase_order_lines": 1,
        "shipments": 1,
        "shipment_lines": 1,
        "quality_inspections": 1,
    }


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("fct_inventory_daily", 1),
        ("rolling_inventory_kpis", 1),
        ("stockout_episodes", 1),
        ("inventory_reconciliation", 2),
    ],
)
def test_snapshots_are_shuffled_and_sorted_once(plan, name, shuffles):
    plan_text = plan(name)
    assert (plan_text.count("Exchange"), plan_text.count("- Sort ")) == (shuffles, 1)


def test_scans_use_column_pruning_and_predicate_pushdown(plan):
    plan_text = plan("supplier_otd_rate")
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan_text)) == {
        "po_id:string,received_date:string",
        "po_id:string,supplier_id:string,promised_date:string",
    }
    assert "EqualTo(reference_type,shipment)" in plan("receipt_event_reconciliation")


@pytest.mark.parametrize(
    ("name", "days"),
    [
        ("daily_receipts", ["received_date"]),
        ("inventory_rollforward", ["received_date", "snapshot_date"]),
        ("inbound_flow_events", ["received_date"]),
        ("outbound_flow_events", ["snapshot_date"]),
        ("flow_event_log", ["received_date", "snapshot_date"]),
    ],
)
def test_horizon_filter_is_pushed_down_to_every_scan(plan, name, days):
    options = {"horizon": Horizon(date(2025, 3, 3), date(2025, 3, 10))}
    if name == "flow_event_log":
        stub_table = SimpleNamespace(replace=lambda df: df)
        options["into"] = SimpleNamespace(mart=lambda _: stub_table)
    pushed_filters = re.findall(r"PushedFilters: \[(.*?)\]", plan(name, **options))
    bounds_pattern = (
        r"GreaterThanOrEqual\((\w+),2025-03-03\), LessThanOrEqual\(\1,2025-03-09\)"
    )
    assert (
        sorted(re.search(bounds_pattern, filters)[1] for filters in pushed_filters)
        == days
    )


@pytest.mark.parametrize(("fact", "day"), FACT_DATE_COLUMNS.items())
def test_date_filter_on_published_fact_uses_data_skipping(
    spark, configure, sample_data, fact, day
):
    configure(
        {"parquet.page.row.count.limit": 20, "parquet.page.size.row.check.min": 20}
    )
    fact_df = ModelRegistry.in_sandbox(spark, sample_data).publish(fact)
    week_df = fact_df.filter(f"{day} BETWEEN DATE '2025-03-03' AND DATE '2025-03-09'")
    matched_count = len(week_df.collect())
    scan = week_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        0
        < matched_count
        <= scan.metrics().apply("numOutputRows").value()
        < fact_df.count() / 4
    )
