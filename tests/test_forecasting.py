"""Test the models on held-out synthetic supply chain data with known patterns and edge cases."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.forecasting.arrivals import open_order_eta, estimate_remaining_waits
from quayside.forecasting.demand import demand_forecast, forecast_demand
from quayside.forecasting.late_risk import (
    late_order_risk,
    risk_metrics,
    score_late_risk,
)
from quayside.forecasting.lead_time import (
    forecast_lead_times,
    lead_time_backtest,
    lead_time_examples,
    lead_time_forecast,
)
from quayside.forecasting.order_features import load_order_features
from quayside.forecasting.segments import segment_suppliers, supplier_segments
from quayside.forecasting.stock_anomalies import (
    SIGNALS,
    inventory_anomaly_model,
    score_anomalies,
)
from quayside.models.lineage import ModelRegistry
from quayside.operators.frames import create_small_df
from quayside.period import DEMAND_MODEL_CUTOFF, HORIZON, ORDER_MODEL_CUTOFF
from quayside.sources.warehouse import Warehouse
from tests.support import records, collect_sorted_rows, write_raw_tables

INJECTED_ANOMALIES = {
    ("k3", 40): "demand",
    ("k5", 70): "unexplained_change",
    ("k7", 98): "receipt",
}


def day(offset: int) -> date:
    return HORIZON.start + timedelta(days=offset)


def generate_orders(rng: random.Random) -> list[tuple]:
    """Return (PO ID, supplier, placed, due, received) tuples, with dates as day offsets."""
    lead_factors = {f"s{i}": 0.5 + i / 15 for i in range(10)} | {None: 0.8}
    orders = []
    for i in range(2000):
        supplier = rng.choice(list(lead_factors))
        placed = rng.randrange(175)
        promised = rng.choice([10, 20, 30])
        lead_time = max(
            3, round(promised * lead_factors[supplier] * rng.lognormvariate(0, 0.2))
        )
        orders.append(
            (f"p{i}", supplier, placed, placed + promised, placed + lead_time)
        )
    return orders + [
        ("unseen", "new", 130, 140, 138),
        ("due early", "s1", 131, 120, 135),
    ]


def generate_stock(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    snapshots = [("k0", "2025-02-30", 5, 5), ("idle", day(3), None, -2)]
    receipts = []
    for i in range(12):
        sku, on_hand = f"k{i}", 2000
        for n in range(180):
            base_demand = (
                (5 + 4 * i) * (0.5 if day(n).weekday() > 4 else 1.2) * (0.7 + n / 300)
            )
            anomaly = INJECTED_ANOMALIES.get((sku, n))
            demand = round(
                base_demand * rng.uniform(0.8, 1.2) * (8 if anomaly == "demand" else 1)
            )
            received = (35 + 28 * i) * (n % 7 == 0) * (9 if anomaly == "receipt" else 1)
            on_hand += (
                received - demand - (300 if anomaly == "unexplained_change" else 0)
            )
            snapshots.append((sku, day(n), on_hand, None if n == 160 else demand))
            receipts += [(f"{sku} {n}", sku, received, day(n))] * (received > 0)
    return snapshots, receipts


@pytest.fixture(scope="module")
def orders():
    return generate_orders(random.Random(0))


@pytest.fixture(scope="module")
def folder(tmp_path_factory, orders):
    snapshots, receipts = generate_stock(random.Random(0))
    po_ids = [order[0] for order in orders]
    return write_raw_tables(
        tmp_path_factory.mktemp("patterned"),
        purchase_orders=records(
            "po_id supplier_id order_date promised_date status",
            *[
                (po, supplier, day(placed), day(due), "closed")
                for po, supplier, placed, due, _ in orders
            ],
            ("undated", None, "pending", None, None),
            ("some day", "s9", day(119), "9999-12-31", "open"),
            ("called off", "s1", day(1), day(9), " Cancelled"),
        ),
        purchase_order_lines=records(
            "po_line_id po_id ordered_qty",
            *[(po, po, 10) for po in [*po_ids, "undated", "some day", "called off"]],
        ),
        shipments=records(
            "shipment_id po_id ship_date received_date",
            *[
                (po, po, day(received - 2), day(received))
                for po, *_, received in orders
            ],
            ("orphan", "nowhere", None, day(5)),
        ),
        shipment_lines=records(
            "shipment_line_id sku_id received_qty received_date", *receipts
        )
        + records(
            "shipment_line_id po_line_id received_qty received_date",
            *[(po, po, 10, day(received)) for po, *_, received in orders],
        ),
        inventory_snapshots=records(
            "sku_id snapshot_date on_hand_qty daily_demand_qty", *snapshots
        ),
    )


def compute_mae_ratio(df, actual_col, baseline_col, pred_col):
    rows = np.array(
        collect_sorted_rows(
            df.dropna(subset=actual_col), actual_col, baseline_col, pred_col
        )
    )
    assert np.isfinite(rows).all() and rows[:, 2].min() >= 0
    return (
        np.abs(rows[:, 0] - rows[:, 2]).mean() / np.abs(rows[:, 0] - rows[:, 1]).mean()
    )


def area_under_roc(rows):
    late, on_time = (
        [p for _, is_late, p in rows if is_late == label] for label in (True, False)
    )
    return (np.sign(np.subtract.outer(late, on_time)).mean() + 1) / 2


def get_recorded_mae_ratio(warehouse, mart):
    metrics = warehouse.mart(f"{mart}_metrics").read().first()
    return pytest.approx(metrics.model_mae / metrics.baseline_mae)


def test_lead_time_forecast_beats_promised_days_on_holdout(spark, folder, orders):
    warehouse = Warehouse.scratch(spark)
    forecast_df = lead_time_forecast(spark, folder, into=warehouse)
    holdout_ids = sorted(
        (po,) for po, _, placed, *_ in orders if day(placed) >= ORDER_MODEL_CUTOFF
    )
    assert collect_sorted_rows(forecast_df, "shipment_id") == holdout_ids
    mae_ratio = compute_mae_ratio(
        forecast_df, "actual_days", "promised_days", "predicted_days"
    )
    assert get_recorded_mae_ratio(warehouse, "lead_time_forecast") == mae_ratio < 0.6


def test_lead_time_predictions_ignore_post_cutoff_receipts(spark, folder):
    models = ModelRegistry.at(spark, folder)

    def predictions(delay):
        delay_expr = f"received_date + if(received_date < DATE '{ORDER_MODEL_CUTOFF}', 0, {delay})"
        shipments_df = models["stg_shipments"].withColumn(
            "received_date", F.expr(delay_expr)
        )
        examples_df = lead_time_examples(shipments_df, load_order_features(models))
        forecast_df = forecast_lead_times(examples_df, ORDER_MODEL_CUTOFF)
        return dict(collect_sorted_rows(forecast_df, "shipment_id", "predicted_days"))

    assert predictions(delay=50) == pytest.approx(predictions(delay=0))


def test_backtest_trains_before_cutoff_and_evaluates_one_month(spark, folder, orders):
    january, april, december = (date(2025, month, 1) for month in (1, 4, 12))
    first, middle, last = collect_sorted_rows(
        lead_time_backtest(spark, folder, [january, april, december])
    )
    errors = [
        abs(received - due)
        for *_, placed, due, received in orders
        if day(placed).month == 4
    ]
    train_count = sum(day(received) < april for *_, received in orders)

    assert (first[1], first[3:]) == (0, (None, None))
    assert middle[:4] == (
        april,
        train_count,
        len(errors),
        pytest.approx(np.mean(errors)),
    )
    assert middle[4] < 0.6 * middle[3]
    assert last == (december, len(orders), 0, None, None)


def test_late_orders_have_higher_risk_scores(spark, folder, orders):
    scored_df = late_order_risk(spark, folder)
    rows = collect_sorted_rows(scored_df, "po_id", "is_late", "late_probability")
    assert {po: is_late for po, is_late, _ in rows} == {
        po: received > due
        for po, _, placed, due, received in orders
        if ORDER_MODEL_CUTOFF <= day(placed) <= day(due) < HORIZON.end
    }
    auc = area_under_roc(rows)
    assert auc > 0.8
    assert risk_metrics(scored_df).first().area_under_roc == pytest.approx(
        auc, abs=0.01
    )


def test_late_risk_handles_single_class_training_data(spark, folder):
    all_late_df = load_order_features(ModelRegistry.at(spark, folder)).withColumn(
        "is_late", F.lit(True)
    )
    scored_df = score_late_risk(all_late_df, ORDER_MODEL_CUTOFF, HORIZON.end)
    min_prob, max_prob = scored_df.agg(
        F.min("late_probability"), F.max("late_probability")
    ).first()
    assert 0.99 < min_prob <= max_prob < 1
    assert risk_metrics(scored_df).first().area_under_roc is None


def test_demand_forecast_beats_mean_baseline(spark, folder):
    warehouse = Warehouse.scratch(spark)
    forecast_df = demand_forecast(spark, folder, into=warehouse)
    assert forecast_df.count() == 13 * 28
    mae_ratio = compute_mae_ratio(
        forecast_df, "actual_qty", "baseline_qty", "forecast_qty"
    )
    assert get_recorded_mae_ratio(warehouse, "demand_forecast") == mae_ratio < 0.5
    idle_df = forecast_df.filter("sku_id = 'idle'")
    assert set(collect_sorted_rows(idle_df, "baseline_qty", "forecast_qty")) == {
        (-2, 0)
    }


def test_demand_forecast_ignores_post_cutoff_snapshots(spark, folder):
    snapshots_df = ModelRegistry.at(spark, folder)["stg_inventory_snapshots"]

    def forecast(df):
        return [
            row[-1]
            for row in collect_sorted_rows(forecast_demand(df, DEMAND_MODEL_CUTOFF))
        ]

    pre_cutoff_df = snapshots_df.filter(F.col("snapshot_date") < DEMAND_MODEL_CUTOFF)
    assert forecast(snapshots_df) == pytest.approx(forecast(pre_cutoff_df))


def test_forecasts_beat_baselines_on_sample_data(spark, sample_data):
    lead_time_df = lead_time_forecast(spark, sample_data)
    demand_df = demand_forecast(spark, sample_data)
    assert (
        compute_mae_ratio(
            lead_time_df, "actual_days", "promised_days", "predicted_days"
        )
        < 0.9
    )
    assert (
        compute_mae_ratio(demand_df, "actual_qty", "baseline_qty", "forecast_qty") < 0.9
    )


def test_risk_backtest_and_segments_meet_thresholds_on_sample_data(
    spark, large_sample_data
):
    risk_df = late_order_risk(spark, large_sample_data)
    assert (
        area_under_roc(
            collect_sorted_rows(risk_df, "po_id", "is_late", "late_probability")
        )
        >= 0.6
    )

    errors = collect_sorted_rows(
        lead_time_backtest(spark, large_sample_data), "model_mae", "baseline_mae"
    )
    assert [model_mae < baseline_mae for model_mae, baseline_mae in errors] == [
        True
    ] * 3

    segmented_df = supplier_segments(spark, large_sample_data)
    suppliers = np.array(collect_sorted_rows(segmented_df.drop("supplier_id", "tier")))
    features = suppliers[:, :-1]
    segments = suppliers[:, -1]
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters = [scaled[segments == segment] for segment in (1, 2, 3, 4)]
    assert all(len(cluster) for cluster in clusters)
    assert (
        sum(cluster.var(axis=0).sum() * len(cluster) for cluster in clusters)
        <= 0.7 * scaled.size
    )


def test_eta_intervals_cover_most_actual_deliveries(spark, folder, orders):
    today = 120
    etas = {
        row.po_id: row for row in open_order_eta(spark, folder, day(today)).collect()
    }
    open_orders = [order for order in orders if order[2] <= today <= order[4]]
    assert set(etas) == {order[0] for order in open_orders} | {"undated", "some day"}
    for row in etas.values():
        assert day(today) <= row.earliest_date <= row.eta_date <= row.latest_date

    outcomes = [
        (etas[po], day(max(due, today)), day(received))
        for po, *_, due, received in open_orders
    ]
    coverage = np.mean(
        [
            row.earliest_date <= received <= row.latest_date
            for row, _, received in outcomes
        ]
    )
    model_mae = np.mean(
        [abs((received - row.eta_date).days) for row, _, received in outcomes]
    )
    baseline_mae = np.mean(
        [abs((received - due).days) for _, due, received in outcomes]
    )
    assert 0.7 < coverage < 0.95
    assert model_mae < 0.6 * baseline_mae


def test_eta_handles_long_transit_times_and_split_shipments(spark, tmp_path):
    today = HORIZON.end

    def days_ago(days):
        return today - timedelta(days=days)

    history = [
        (f"past {days}", days_ago(4000), days_ago(4000 - days))
        for days in (500, 1000, 3000)
    ]
    in_transit = [
        ("slow", days_ago(450), None),
        ("slower", days_ago(1200), None),
        ("split", days_ago(9), None),
    ]
    po_ids = [po for po, _, _ in history + in_transit]
    folder = write_raw_tables(
        tmp_path,
        purchase_orders=records(
            "po_id order_date", *[(po, days_ago(4000)) for po in po_ids]
        ),
        purchase_order_lines=records(
            "po_line_id po_id", *[(po, po) for po, _, _ in in_transit]
        ),
        shipments=records(
            "shipment_id po_id ship_date received_date",
            *[
                (po, po, shipped, received)
                for po, shipped, received in history + in_transit
            ],
            ("overtaking part", "split", days_ago(5), days_ago(3)),
        ),
    )
    slow, slower, split = collect_sorted_rows(
        open_order_eta(spark, folder), "po_id", "stage", "eta_date"
    )
    assert (slow[2] - today).days == pytest.approx(1000 - 450, rel=0.03)
    assert (slower[2] - today).days == pytest.approx(3000 - 1200, rel=0.03)
    assert split[1] == "in_transit"


def test_anomaly_scores_are_monotonic_for_extreme_deviations(spark):
    z_scores = [0.5] * 50 + [40.0, 60.0, -140.0, 1e6]
    schema = ", ".join(f"{signal}_z double" for signal in SIGNALS)
    scored_df = score_anomalies(
        create_small_df(spark, [(z, 0.0, None, 0.0) for z in z_scores], schema)
    )
    scores = dict(collect_sorted_rows(scored_df, "demand_z", "anomaly_score"))
    assert scores[0.5] < scores[40] < scores[60] < scores[-140] < scores[1e6]


def test_censored_waits_reduce_arrival_probability():
    estimates = estimate_remaining_waits(
        running=np.array([0, 0, 0, 5]), ended=np.array([0, 4, 1, 0])
    )
    assert estimates == [
        ([1, 1, 2], pytest.approx(0.5)),
        ([0, 0, 1], pytest.approx(0.5)),
        ([0, 0, 0], pytest.approx(1 / 6)),
        ([1, 1, 2], 0),
    ]


def test_detects_injected_anomalies_with_few_false_positives(spark, folder):
    rows = inventory_anomaly_model(spark, folder).collect()
    detected = {
        (row.sku_id, row.snapshot_date): row.main_signal
        for row in rows
        if row.is_anomaly
    }
    assert len(rows) == 12 * 180 + 1
    assert all(math.isfinite(row.anomaly_score) for row in rows)
    assert {
        (sku, n): detected.get((sku, day(n))) for sku, n in INJECTED_ANOMALIES
    } == INJECTED_ANOMALIES
    assert len(detected) <= len(INJECTED_ANOMALIES) + 5


def test_segmentation_recovers_clusters_ranked_by_performance(spark):
    rng = random.Random(0)
    rows = [
        (
            f"{level} {n}",
            None,
            1 - level / 5 + rng.random() / 50,
            10.0 * level,
            1.0,
            900.0 * level,
        )
        for level in (1, 2, 3, 4)
        for n in range(15)
    ]
    scorecard_df = create_small_df(
        spark,
        [*rows, ("idle", "approved", None, None, 1.0, None)],
        "supplier_id string, tier string, otd_rate double, avg_lead_time_days double, "
        "fill_rate double, defect_ppm double",
    )
    segments = collect_sorted_rows(
        segment_suppliers(scorecard_df), "supplier_id", "segment"
    )
    assert segments == sorted((row[0], int(row[0][0])) for row in rows)
    assert collect_sorted_rows(
        segment_suppliers(scorecard_df.filter("supplier_id = '2 0'")), "segment"
    ) == [(1,)]
