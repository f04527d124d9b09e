"""Tests for analytics and audits against hand-computed results. Invalid values are synthetic."""

import json
import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from quayside.analytics import (
    delivery,
    flow,
    inspections,
    orders,
    stock,
    stockouts,
    valuation,
)
from quayside.period import Horizon
from quayside.plans.catalog_history import supplier_catalog_history
from tests.support import (
    LANDED,
    records,
    collect_sorted_rows,
    write_feeds,
    write_raw_tables,
)

ORDER = "po_id supplier_id order_date promised_date status"
PO_LINE_COLUMNS = "po_line_id po_id sku_id ordered_qty"
LOT_COLUMNS = "shipment_line_id po_line_id sku_id received_qty received_date"
SNAPSHOT_COLUMNS = "sku_id snapshot_date on_hand_qty daily_demand_qty in_stockout"


def june_date(day: int) -> date:
    return date(2025, 5, 31) + timedelta(days=day)


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query on a warehouse containing only the given rows."""
    return lambda query, **tables: query(spark, write_raw_tables(tmp_path, **tables))


def test_backlog_subtracts_dated_positive_receipts_and_tracks_overdue_quantity(ask):
    backlog_df = ask(
        orders.open_order_backlog_daily,
        purchase_orders=records(
            ORDER,
            ("p", "s", june_date(26), june_date(27), "closed"),
            ("q", "s", june_date(29), None, "open"),
        ),
        purchase_order_lines=records(
            PO_LINE_COLUMNS, ("1", "p", "a", 10), ("2", "p", "a", 3), ("3", "q", "a", 1)
        ),
        shipment_lines=records(
            LOT_COLUMNS,
            ("part", "1", "a", 4, june_date(27)),
            ("return", "1", "a", -2, june_date(28)),
            ("undated", "1", "a", 6, None),
            ("surplus", "2", "a", 9, june_date(28)),
        ),
    )
    assert collect_sorted_rows(backlog_df.drop("supplier_id")) == [
        (june_date(26), 2, 13, 0),
        (june_date(27), 2, 9, 0),
        (june_date(28), 1, 6, 6),
        (june_date(29), 2, 7, 6),
    ]


def test_order_is_otif_only_if_all_due_lines_are_otif(ask):
    otif_df = ask(
        orders.on_time_in_full,
        purchase_orders=records(
            "po_id supplier_id promised_date",
            *[
                ("met", "s", june_date(9)),
                ("missed", "s", june_date(9)),
                ("not due", "s", june_date(30)),
            ],
        ),
        purchase_order_lines=records(
            "po_line_id po_id ordered_qty",
            *[
                (1, "met", 5),
                (2, "met", 0),
                (3, "missed", 5),
                (4, "missed", 5),
                (5, "not due", 5),
            ],
        ),
        shipment_lines=records(
            LOT_COLUMNS,
            *[
                ("a", 1, "k", 2, june_date(1)),
                ("b", 1, "k", 3, june_date(9)),
                ("c", 3, "k", 7, june_date(9)),
            ],
            *[("d", 4, "k", 5, june_date(10)), ("e", 4, "k", 5, None)],
        ),
    )
    assert collect_sorted_rows(otif_df) == [("s", 3, 2, 2, 1, 0.5)]


def test_promised_date_is_null_for_missing_supplier_or_out_of_range_date(ask):
    promised_dates_df = ask(
        orders.po_promised_date,
        suppliers=records(
            "supplier_id promised_lead_time_days", ("s", -2), ("t", 3_000_000)
        ),
        purchase_orders=records(
            ORDER, *[(key, key, june_date(10), june_date(11), None) for key in "stu"]
        ),
    )
    assert collect_sorted_rows(
        promised_dates_df, "po_id", "derived_promised_date", "gap_days"
    ) == [
        ("s", june_date(8), 3),
        ("t", None, None),
        ("u", None, None),
    ]


def test_suggested_quantity_rounds_half_to_even_with_minimum_of_one(ask):
    demand_by_sku = {"a": [3, 0, 0, 0, None], "b": [0], "c": [None], "d": [100]}
    suggestions_df = ask(
        orders.seasonal_order_quantity,
        purchase_orders=records(
            "po_id order_date", ("spring", "2025-03-21"), ("summer", june_date(20))
        ),
        purchase_order_lines=records(
            PO_LINE_COLUMNS,
            *[(sku, "spring", sku, 1) for sku in "abc"],
            ("d", "summer", "d", 1),
        ),
        inventory_snapshots=records(
            SNAPSHOT_COLUMNS,
            *[
                (sku, june_date(day), 0, qty, None)
                for sku, history in demand_by_sku.items()
                for day, qty in enumerate(history)
            ],
        ),
    )
    assert collect_sorted_rows(suggestions_df, "sku_id", "suggested_qty") == [
        ("a", 10),
        ("b", 1),
        ("d", 1890),
    ]


def test_rejects_lot_at_exactly_five_percent_defect_rate(ask):
    lots = [
        (0, 3, "accept"),
        (100, 4, "Rework"),
        (100, 5, "reject"),
        (9, -1, None),
        (None, 1, "x"),
    ]
    dispositions_df = ask(
        inspections.inspection_disposition,
        quality_inspections=records(
            "inspection_id inspected_qty defect_qty disposition",
            *[(inspection_id, *lot) for inspection_id, lot in enumerate(lots)],
        ),
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(dispositions_df.drop("source_disposition"))
    ] == [
        ("accept", False),
        ("rework", True),
        ("reject", False),
        ("rework", True),
        (None, None),
    ]


def test_month_without_deliveries_resets_on_time_decline_streak(ask):
    on_time_count_by_month = {1: 4, 2: 3, 3: 2, 5: 1, 6: 1, 7: 0}
    declines_df = ask(
        delivery.slipping_suppliers,
        purchase_orders=records(
            "po_id supplier_id promised_date",
            (True, "s", "2026-01-01"),
            (False, "s", "2024-01-01"),
        ),
        shipments=records(
            "shipment_id po_id received_date",
            *[
                (f"{month} {n}", n < on_time_count, date(2025, month, 9))
                for month, on_time_count in on_time_count_by_month.items()
                for n in range(4)
            ],
        ),
    )
    assert [(row[1].month, *row[2:]) for row in collect_sorted_rows(declines_df)] == [
        (2, 4, 0.75, 1.0, 1),
        (3, 4, 0.5, 0.75, 2),
        (7, 4, 0.0, 0.25, 1),
    ]


def test_stockout_episode_ends_on_gap_or_null_flag_and_recovers_only_on_false_flag(ask):
    stockout_flags = {1: True, 2: True, 3: False, 4: True, 6: True, 7: None}
    snapshots = [
        ("a", june_date(day), 9, None if day == 2 else day, flag)
        for day, flag in stockout_flags.items()
    ]
    episodes_df = ask(
        stockouts.stockout_episodes,
        inventory_snapshots=records(SNAPSHOT_COLUMNS, *snapshots),
    )
    assert collect_sorted_rows(episodes_df.drop("sku_id")) == [
        (june_date(1), june_date(2), 2, 1, True),
        (june_date(4), june_date(4), 1, 4, False),
        (june_date(6), june_date(6), 1, 6, False),
    ]


def test_inbound_order_defers_stockout_only_if_due_by_stockout_date(ask):
    due_day_by_sku = {"in time": 6, "too late": 7, "plenty": 46}
    outlook_df = ask(
        stockouts.stockout_outlook,
        inventory_snapshots=records(
            SNAPSHOT_COLUMNS,
            *[
                (sku, june_date(1), 91 if sku == "plenty" else 10, 2, None)
                for sku in due_day_by_sku
            ],
            ("idle", june_date(1), 0, 0, None),
        ),
        purchase_orders=records(
            ORDER,
            *[
                (sku, "s", None, june_date(day), "open")
                for sku, day in due_day_by_sku.items()
            ],
            ("closed", "s", None, june_date(2), "closed"),
        ),
        purchase_order_lines=records(
            PO_LINE_COLUMNS,
            *[(sku, sku, sku, 4) for sku in due_day_by_sku],
            ("x", "closed", "too late", 99),
        ),
    )
    assert collect_sorted_rows(
        outlook_df, "sku_id", "inbound_qty", "stockout_date"
    ) == [
        ("in time", 4, june_date(8)),
        ("plenty", 4, None),
        ("too late", 4, june_date(6)),
    ]


def test_stockout_is_attributed_once_per_supplier_strictly_between_promised_and_received_dates(
    ask,
):
    attributions_df = ask(
        stockouts.stockouts_from_late_orders,
        purchase_orders=records(
            ORDER,
            ("p", "s", None, june_date(1), None),
            ("q", "t", None, june_date(4), None),
        ),
        purchase_order_lines=records(
            PO_LINE_COLUMNS, (1, "p", "a", 1), (2, "p", "a", 1), (3, "q", "a", 1)
        ),
        shipment_lines=records(
            LOT_COLUMNS, ("x", 1, "a", 1, june_date(4)), ("y", 2, "a", 1, june_date(3))
        ),
        inventory_snapshots=records(
            SNAPSHOT_COLUMNS, *[("a", june_date(n), 0, n, True) for n in range(1, 7)]
        ),
    )
    assert collect_sorted_rows(attributions_df) == [
        ("s", 2, 1, 2 + 3),
        ("t", 2, 1, 5 + 6),
    ]


def test_fifo_allocates_stock_to_latest_lots_and_remainder_has_null_age(ask):
    stock_age_df = ask(
        valuation.fifo_stock_age,
        inventory_snapshots=records(
            "sku_id snapshot_date on_hand_qty",
            *[
                ("a", june_date(10), 7),
                ("a", june_date(12), None),
                ("b", june_date(10), 5),
            ],
        ),
        shipment_lines=records(
            "shipment_line_id sku_id received_qty received_date",
            *[
                ("old", "a", 9, june_date(1)),
                ("tie 1", "a", 5, june_date(8)),
                ("tie 2", "a", 5, june_date(8)),
            ],
            *[("later", "a", 9, june_date(11)), ("only", "b", 2, june_date(10))],
        ),
    )
    assert collect_sorted_rows(stock_age_df.drop("received_date")) == [
        ("a", "tie 1", 2, 2),
        ("a", "tie 2", 5, 2),
        ("b", "only", 2, 0),
        ("b", None, 3, None),
    ]


def test_valuation_uses_latest_order_price_and_falls_back_to_unit_cost(ask):
    valuation_df = ask(
        valuation.inventory_valuation,
        skus=records("sku_id unit_cost abc_class", ("a", "1.50", "A")),
        purchase_orders=records("po_id order_date", ("p", june_date(2))),
        purchase_order_lines=records(
            "po_line_id po_id sku_id unit_price",
            *[(1, "p", "a", 9), (2, "p", "a", 2), (3, "p", "a", None)],
        ),
        inventory_snapshots=records(
            "sku_id snapshot_date on_hand_qty",
            *[("a", june_date(1), 3), ("a", june_date(2), -3), ("?", june_date(2), 1)],
        ),
    )
    assert collect_sorted_rows(valuation_df) == [
        (june_date(1), "A", 1, 0, Decimal("4.50")),
        (june_date(2), "A", 1, 0, Decimal("-6.00")),
        (june_date(2), None, 1, 1, Decimal("0.00")),
    ]


def test_demand_anomalies_require_two_weeks_of_history_with_nonzero_variance(ask):
    demand_by_sku = {
        "judged": [9, 11] * 7,
        "short": [9, 11] * 6 + [10],
        "flat": [10] * 14,
    }
    snapshots = [
        (sku, june_date(n), 0, qty, None)
        for sku, history in demand_by_sku.items()
        for n, qty in enumerate([*history, 20])
    ]
    anomalies_df = ask(
        stock.demand_anomalies,
        inventory_snapshots=records(SNAPSHOT_COLUMNS, *snapshots),
    )
    stddev = math.sqrt(14 / 13)
    expected_stats = pytest.approx(stddev), pytest.approx(10 / stddev)
    assert collect_sorted_rows(anomalies_df) == [
        ("judged", june_date(14), 20, 14, 10.0, *expected_stats)
    ]


def test_receipts_and_flow_events_respect_horizon_bounds(spark, tmp_path):
    week = Horizon(june_date(4), june_date(11))
    lots = [(3, 1), (4, 5), (4, -2), (10, None), (11, 1), ("2025-06-05 or so", 1)]
    demand_by_day = {3: 100, 4: 2, 8: 3, 9: 1, 10: -1, 11: 100}
    warehouse_dir = write_raw_tables(
        tmp_path,
        shipment_lines=records(
            LOT_COLUMNS,
            *[
                (
                    line_id,
                    None,
                    "a",
                    qty,
                    june_date(day) if isinstance(day, int) else day,
                )
                for line_id, (day, qty) in enumerate(lots)
            ],
        ),
        inventory_snapshots=records(
            SNAPSHOT_COLUMNS,
            *[
                ("a", june_date(day), 0, qty, None)
                for day, qty in demand_by_day.items()
            ],
            ("b", june_date(9), 0, 4, None),
        ),
    )
    assert collect_sorted_rows(stock.daily_receipts(spark, warehouse_dir, week)) == [
        ("a", june_date(4), 3, 2)
    ]

    inbound_df = flow.inbound_flow_events(spark, warehouse_dir, week)
    assert collect_sorted_rows(
        inbound_df, "shipment_line_id", "event_type", "qty", "event_ts"
    ) == [
        *[("1", "putaway", 5, june_date(5)), ("1", "received", 5, june_date(4))],
        *[("2", "putaway", -2, june_date(5)), ("2", "received", -2, june_date(4))],
        *[
            ("3", "putaway", None, june_date(10)),
            ("3", "received", None, june_date(10)),
        ],
    ]
    outbound_df = flow.outbound_flow_events(spark, warehouse_dir, week)
    weekly_rows = [
        ("a", 5, june_date(8), "demand", "WK-2025-06-02"),
        ("b", 4, june_date(10), "demand", "WK-2025-06-09"),
    ]
    assert collect_sorted_rows(outbound_df) == [
        (event_type, *row)
        for event_type in ("picked", "shipped")
        for row in weekly_rows
    ]

    def collect_event_keys(horizon):
        event_log_df = flow.flow_event_log(spark, warehouse_dir, horizon)
        return collect_sorted_rows(event_log_df, "event_id", "event_type", "source_key")

    assert len({event_id for event_id, _, _ in collect_event_keys(week)}) == 10
    assert set(collect_event_keys(week)) < set(
        collect_event_keys(Horizon(june_date(1), june_date(30)))
    )


def test_supplier_history_adds_version_only_when_terms_change(spark, tmp_path):
    page_bodies = [
        [{"supplier_id": "s", "tier": "a", "promised_lead_time_days": 7}],
        [{"supplier_id": "s", "country": "DE"}],
        [{"supplier_id": "s", "tier": "b"}, {"supplier_id": "s", "tier": "a"}],
        [{"supplier_id": "s", "tier": "refused"}, {"supplier_id": None, "tier": "x"}],
        [{"supplier_id": "s", "tier": None}],
    ]
    fetch_times = [LANDED + timedelta(days=n) for n in range(5)]
    pages = [
        (n, "suppliers", fetch_times[n], json.dumps(body))
        for n, body in enumerate(page_bodies)
    ]
    assert collect_sorted_rows(
        supplier_catalog_history(spark, write_feeds(tmp_path, pages=pages))
    ) == [
        ("s", 1, "a", "7", fetch_times[0], fetch_times[4]),
        ("s", 2, None, "7", fetch_times[4], None),
    ]
