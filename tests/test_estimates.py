"""Tests comparing sketches and solvers with exact results, on data with nulls and a hot key."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from quayside.analytics import delivery, flow, lead_effects
from quayside.analytics.delivery import lead_time_percentiles
from quayside.analytics.flow import estimate_active_skus, estimate_busiest_skus
from quayside.analytics.lead_effects import lead_time_effects
from quayside.operators.frames import create_small_df
from tests.support import records, collect_sorted_rows, write_raw_tables

EVENT_SCHEMA = "sku_id string, event_ts date"
SHIPMENT_SCHEMA = "supplier_id string, carrier string, lead_time_days int"


@pytest.fixture(scope="module")
def events():
    """Generate more SKUs than a sketch has counters: one hot, some near the threshold, many rare."""
    rng = random.Random(0)
    skus = ["hot"] * 33_000 + [None] * 500 + [""] * 300
    skus += [f"near {count}" for count in range(90, 220, 5) for _ in range(count)]
    skus += [f"rare {rng.randrange(50_000)}" for _ in range(63_000)]
    event_dates = [None] + [
        date(2025, 1, 1) + timedelta(days=offset) for offset in (0, 1, 27, 28, 29, 90)
    ]
    return [(sku, rng.choice(event_dates)) for sku in rng.sample(skus, len(skus))]


def test_busiest_sku_estimates_are_within_error_bound(spark, events, monkeypatch):
    monkeypatch.setattr("quayside.analytics.flow._SKETCHES_PER_MERGE", 2)
    exact_counts = Counter(sku for sku, _ in events if sku is not None)
    total = exact_counts.total()
    heavy_hitters = collect_sorted_rows(
        estimate_busiest_skus(create_small_df(spark, events, EVENT_SCHEMA))
    )

    assert {sku for sku, _, _ in heavy_hitters} >= {
        sku for sku, n in exact_counts.items() if n >= 0.002 * total
    }
    for sku, estimate, reported_total in heavy_hitters:
        assert exact_counts[sku] >= 0.001 * total
        assert abs(estimate - exact_counts[sku]) <= 0.001 * total
        assert reported_total == total


def test_active_skus_are_estimated_within_five_percent(spark, events):
    skus_by_day = defaultdict(set)
    for sku, day in events:
        if sku is not None and day:
            skus_by_day[day].add(sku)
    estimates = collect_sorted_rows(
        estimate_active_skus(create_small_df(spark, events, EVENT_SCHEMA))
    )

    assert [row[0] for row in estimates] == sorted(skus_by_day)
    for day, event_count, daily_estimate, trailing_estimate in estimates:
        window_sku_sets = [
            skus
            for event_date, skus in skus_by_day.items()
            if 0 <= (day - event_date).days < 28
        ]
        assert event_count == sum(
            sku is not None and event_date == day for sku, event_date in events
        )
        assert daily_estimate == pytest.approx(len(skus_by_day[day]), rel=0.05)
        assert trailing_estimate == pytest.approx(
            len(set().union(*window_sku_sets)), rel=0.05
        )


def test_percentiles_are_within_rank_error_bound(spark):
    rng = random.Random(0)
    shipment_counts = {"road": 30_000, None: 101, "": 2, "rail": 1}
    lead_times = {
        carrier: [rng.randint(-50, 9000) for _ in range(count)]
        for carrier, count in shipment_counts.items()
    }
    rows = [
        ("s", carrier, lead_time)
        for carrier, values in lead_times.items()
        for lead_time in [*values, None]
    ]
    shipments_df = create_small_df(spark, rows, SHIPMENT_SCHEMA).selectExpr(
        "*", "DATE '2025-03-09' AS received_date"
    )
    estimates = collect_sorted_rows(lead_time_percentiles(shipments_df))

    assert {carrier: count for carrier, _, count, *_ in estimates} == shipment_counts
    for carrier, _, _, *percentiles in estimates:
        values = np.array(lead_times[carrier])
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert estimate in values
            assert (values < estimate).mean() <= quantile + 0.005
            assert (values <= estimate).mean() >= quantile - 0.005


@pytest.mark.parametrize("more_carriers", [0, 600])
def test_lead_time_effects_match_dense_ridge_regression(spark, more_carriers):
    rng = random.Random(0)
    suppliers = ["hot"] * 5 + ["a", "b", "rail"]
    carriers = ["rail", "road", ""] * 300 + [
        f"haulier {n}" for n in range(more_carriers)
    ] * 3
    rows = [
        (rng.choice(suppliers), carrier, rng.randint(-3, 40)) for carrier in carriers
    ]
    rows.append(("alone", "own truck", 90))
    rows_with_nulls = [(None, "rail", 5), ("a", None, 5), ("undated", "rail", None)]
    shipments_df = create_small_df(spark, rows + rows_with_nulls, SHIPMENT_SCHEMA)

    row_features = [
        {("supplier", supplier), ("carrier", carrier)} for supplier, carrier, _ in rows
    ]
    features = sorted(set().union(*row_features))
    design_matrix = np.array(
        [[feature in row for feature in features] for row in row_features], dtype=float
    )
    lead_times = np.array([row[2] for row in rows])
    coefficients = np.linalg.solve(
        design_matrix.T @ design_matrix + np.eye(len(features)),
        design_matrix.T @ (lead_times - lead_times.mean()),
    )

    assert collect_sorted_rows(lead_time_effects(shipments_df)) == [
        (*feature, count, pytest.approx(lead_times.mean() + coefficient, abs=1e-7))
        for feature, count, coefficient in zip(
            features, design_matrix.sum(axis=0), coefficients, strict=True
        )
    ]


def test_queries_are_exact_on_small_input(spark, tmp_path):
    start_date = date(2025, 3, 1)
    end_date = date(2025, 3, 28)
    flow_events = [
        ("a", start_date),
        ("a", start_date),
        ("b", end_date),
        ("b", "some day"),
        (None, end_date),
    ]
    warehouse_dir = write_raw_tables(
        tmp_path,
        material_flow_events=records(
            "event_id sku_id event_ts",
            *[(event_id, *event) for event_id, event in enumerate(flow_events)],
        ),
        purchase_orders=records("po_id supplier_id order_date", ("p", "s", start_date)),
        shipments=records(
            "shipment_id po_id carrier received_date",
            (1, "p", "rail", "2025-03-03"),
            (2, "p", "road", "2025-03-11"),
            (3, "p", "road", None),
        ),
    )
    assert collect_sorted_rows(flow.approx_active_skus(spark, warehouse_dir)) == [
        (start_date, 2, 1, 1),
        (end_date, 1, 1, 2),
    ]
    assert collect_sorted_rows(flow.approx_busiest_skus(spark, warehouse_dir)) == [
        ("a", 2, 4),
        ("b", 2, 4),
    ]
    assert collect_sorted_rows(
        delivery.approx_lead_time_percentiles(spark, warehouse_dir)
    ) == [
        ("rail", start_date, 1, 2, 2, 2),
        ("road", start_date, 1, 10, 10, 10),
    ]
    # The mean lead time is 6 days, and the ridge penalty halves each carrier's 4-day deviation.
    assert collect_sorted_rows(
        lead_effects.supplier_carrier_lead_effects(spark, warehouse_dir)
    ) == [
        ("carrier", "rail", 1, pytest.approx(4)),
        ("carrier", "road", 1, pytest.approx(8)),
        ("supplier", "s", 2, pytest.approx(6)),
    ]


def test_empty_or_all_null_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            estimate_busiest_skus(create_small_df(spark, [(None, None)], EVENT_SCHEMA))
        )
        == []
    )
    assert (
        collect_sorted_rows(
            lead_time_effects(create_small_df(spark, [], SHIPMENT_SCHEMA))
        )
        == []
    )
