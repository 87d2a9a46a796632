"""Tests for the five core metrics, using event logs small enough to verify by hand."""

import pytest

from stocktide.operators import metrics
from stocktide.operators.orders import first_allocations, pair_orders
from tests.support import at, event, make_event_log, rows


def order(order_id, seconds, qty=1, atp_qty=5, **fields):
    stock_fields = {"available_qty": atp_qty, "atp_qty": atp_qty}
    return event(
        "ORDER_CREATED", seconds, order_id=order_id, qty=qty, **stock_fields, **fields
    )


def allocation(order_id, seconds, **fields):
    return event("ALLOCATED", seconds, order_id=order_id, **fields)


def reading(seconds, available, allocated=0, atp=0, event_type="STOCK_UPDATE"):
    return event(
        event_type,
        seconds,
        available_qty=available,
        allocated_qty=allocated,
        atp_qty=atp,
    )


ORDER_EVENTS = [
    order("just in time", 0),
    allocation("just in time", 600, fc_id="F2"),
    order("a second late", 299),
    allocation("a second late", 900),
    order("never allocated", 120),
    order("allocated twice", 300),
    allocation("allocated twice", 360),
    allocation("allocated twice", 420),
    order("allocated early", 360, qty=5),
    allocation("allocated early", 300),
    order("short of stock", 600, qty=6, sku_id="B"),
    allocation("short of stock", 780),
    allocation("no such order", 840),
]


def test_stock_outs_count_only_updates_with_zero_available_qty(spark):
    ignored_events = [
        reading(120, -1),
        reading(180, None),
        reading(240, 0, event_type="INVENTORY_ADJUSTMENT"),
    ]
    events_df = make_event_log(
        spark, [reading(60, 0), reading(0, 0), reading(None, 0), *ignored_events]
    )
    assert rows(metrics.stock_outs(events_df)) == [("A", "F1", "WEST", 3, at(60))]


def test_backorders_sum_all_quantities_and_count_distinct_orders(spark):
    backorders = [("O1", 5), ("O1", 5), ("O1", None), (None, 2), ("", 1)]
    events = [
        event("BACKORDERED", i, order_id=order_id, qty=qty)
        for i, (order_id, qty) in enumerate(backorders)
    ]
    events_df = make_event_log(spark, [*events, allocation("O1", 60)])
    assert rows(metrics.backorders(events_df)) == [("A", "F1", "WEST", 13, 2, at(4))]


@pytest.mark.parametrize(
    ("quantities", "findings"),
    [
        ((0, 5, 0), []),
        ((0, 6, 0), [(0, 1)]),
        ((-1, 0, 0), [(1, 0)]),
        ((-6, 0, 0), [(1, 1)]),
        ((9, None, None), [(0, 1)]),
        ((None, 0, 0), []),
        ((0, -(2**31), -(2**31)), [(0, 1)]),
    ],
)
def test_accuracy_counts_negative_stock_and_differences_above_five(
    spark, quantities, findings
):
    events_df = make_event_log(spark, [reading(0, *quantities, event_type="ALLOCATED")])
    assert (
        rows(
            metrics.inventory_accuracy(events_df),
            "negative_inventory_count",
            "mismatch_count",
        )
        == findings
    )


def test_pairs_fan_out_and_keep_unallocated_orders(spark, any_task_size):
    events_df = make_event_log(
        spark, [*ORDER_EVENTS, order(None, 0), allocation(None, 1)]
    )
    assert rows(
        pair_orders(events_df),
        "order_id",
        "allocation_lag_minutes",
        "allocated_within_10_min",
    ) == [
        ("a second late", 601 / 60, False),
        ("allocated early", -1.0, False),
        ("allocated twice", 1.0, True),
        ("allocated twice", 2.0, True),
        ("just in time", 10.0, True),
        ("never allocated", None, None),
        ("short of stock", 3.0, True),
        (None, None, None),
    ]


def test_first_allocations_keep_one_row_per_order_line(spark, any_task_size):
    events_df = make_event_log(
        spark,
        [
            order("O", 0),
            order("O", 90),
            *(allocation("O", seconds) for seconds in (120, None, 60)),
        ],
    )
    assert rows(
        first_allocations(events_df), "event_seq", "allocation_lag_minutes"
    ) == [(1, 1.0), (2, -0.5)]


def test_success_groups_pairs_by_order_bucket_and_center(spark, any_task_size):
    events_df = make_event_log(
        spark, [*ORDER_EVENTS, order("untimed", None), allocation("untimed", 0)]
    )
    assert rows(metrics.allocation_success(events_df)) == [
        (at(0), at(300), "F1", "WEST", 3, 1, 33.33),
        (at(300), at(600), "F1", "WEST", 3, 2, 66.67),
        (at(600), at(900), "F1", "WEST", 1, 1, 100.0),
    ]


def test_success_supports_custom_bucket_size_and_sla(spark):
    success_df = metrics.allocation_success(
        make_event_log(spark, ORDER_EVENTS), bucket_seconds=3600, sla_seconds=120
    )
    assert rows(success_df) == [(at(0), at(3600), "F1", "WEST", 7, 2, 28.57)]


def test_lag_requires_sufficient_stock_and_includes_negative_and_long_lags(
    spark, any_task_size
):
    events_df = make_event_log(
        spark,
        [*ORDER_EVENTS, order("untimed", None, sku_id="C"), allocation("untimed", 0)],
    )
    assert rows(metrics.allocation_lag(events_df)) == [
        ("A", "F1", "WEST", 5, 4.4, 601 / 60),
        ("C", "F1", "WEST", 1, None, None),
    ]
