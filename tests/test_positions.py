"""Tests for reported stock positions over time and the replenishment metrics derived from them."""

from datetime import date

from stocktide.jobs.current_stock import CurrentStock
from stocktide.operators import positions, products, replenishment
from tests.support import at, event, make_event_log, rows

SECONDS_PER_DAY = 86_400


def update(seconds, stock_qty, **fields):
    return event(
        "STOCK_UPDATE", seconds, available_qty=stock_qty, atp_qty=stock_qty, **fields
    )


def order(seconds, qty, **fields):
    return event("ORDER_CREATED", seconds, qty=qty, **fields)


def test_stock_out_episode_includes_orders_in_half_open_interval(spark, any_task_size):
    orders = [order(9, 100), order(10, 1), order(25, 2), order(30, 100), order(50, 4)]
    readings = [
        update(10, 0),
        update(15, None),
        update(20, 0),
        update(30, -1),
        update(40, 0),
    ]
    episodes_df = positions.find_stock_out_episodes(
        make_event_log(spark, orders + readings)
    )
    assert rows(
        episodes_df,
        "start_time",
        "end_time",
        "duration_seconds",
        "zero_readings",
        "ordered_qty",
    ) == [
        (at(10), at(30), 20, 2, 3),
        (at(40), None, None, 1, 4),
    ]


def test_in_stock_rate_carries_forward_stock_from_before_period(spark, any_task_size):
    events_df = make_event_log(
        spark,
        [
            update(-500, 3),
            update(25, 0),
            update(50, None),
            update(75, 1),
            update(500, 0),
        ],
    )
    assert rows(positions.in_stock_rate(events_df, at(0), at(100))) == [
        ("A", "F1", 100, 50, 50.0)
    ]


def test_history_adds_version_only_when_last_reading_per_timestamp_changes(
    spark, any_task_size
):
    events_df = make_event_log(
        spark,
        [
            update(0, 5),
            update(1, 9),
            update(1, 5),
            update(2, None),
            update(3, None),
            update(4, 5),
        ],
    )
    assert rows(
        positions.build_position_history(events_df),
        "valid_from",
        "valid_to",
        "available_qty",
    ) == [
        (at(0), at(2), 5),
        (at(2), at(4), None),
        (at(4), None, 5),
    ]


def test_closing_stock_is_forward_filled_on_days_without_events(spark):
    events_df = make_event_log(
        spark,
        [
            update(-90 * SECONDS_PER_DAY, 7),
            update(SECONDS_PER_DAY, 3),
            update(SECONDS_PER_DAY, 4),
            update(9 * SECONDS_PER_DAY, 0),
        ],
    )
    closing_df = positions.compute_daily_closing_stock(
        events_df, date(2025, 3, 1), date(2025, 3, 3)
    )
    assert rows(closing_df, "stock_date", "available_qty", "event_count") == [
        (date(2025, 3, 1), 7, 0),
        (date(2025, 3, 2), 4, 2),
        (date(2025, 3, 3), 4, 0),
    ]


def test_snapshots_are_reconciled_with_log_as_of_snapshot_time(spark, any_task_size):
    events_df = make_event_log(
        spark, [update(10, 20), update(15, None), update(30, 50)]
    )
    snapshots_df = make_event_log(
        spark,
        [
            update(9, 20),
            update(10, 25),
            update(10, 25),
            update(20, 26),
            update(30, None),
        ],
    )
    assert rows(
        positions.reconcile_snapshots(snapshots_df, events_df),
        "snapshot_time",
        "difference",
        "status",
    ) == [
        (at(9), None, "not_logged"),
        (at(10), 5, "match"),
        (at(20), 6, "mismatch"),
        (at(30), None, "not_counted"),
    ]


def test_current_stock_ignores_stale_readings_and_replayed_batches(spark, tmp_path):
    table = CurrentStock(spark, str(tmp_path))
    table.merge_snapshots(
        make_event_log(spark, [update(10, 1), update(10, 2, sku_id="B")])
    )
    batch_df = make_event_log(spark, [update(9, 3), update(10, 0, sku_id="B")])
    for _ in range(2):
        table.merge_events(batch_df)
        assert rows(table.read(), "sku_id", "source", "available_qty") == [
            ("A", "snapshot", 1),
            ("B", "event", 0),
        ]


def test_abc_class_depends_on_cumulative_share_of_higher_ranked_skus(
    spark, any_task_size
):
    qty_by_sku = {"e": 1, "b": 1, "d": 4, "a": 79, "c": 15}
    events_df = make_event_log(
        spark, [order(0, qty, sku_id=sku_id) for sku_id, qty in qty_by_sku.items()]
    )
    assert rows(
        products.assign_abc_classes(events_df),
        "sku_rank",
        "sku_id",
        "cumulative_share",
        "abc_class",
    ) == [
        (1, "a", 79.0, "A"),
        (2, "c", 94.0, "A"),
        (3, "d", 98.0, "B"),
        (4, "b", 99.0, "C"),
        (5, "e", 100.0, "C"),
    ]


def test_demand_variability_increases_reorder_point(spark):
    steady_orders = [
        order(-day * SECONDS_PER_DAY, 10, sku_id=sku_id)
        for day in (1, 2, 3)
        for sku_id in ("steady", "stocked")
    ]
    stock_updates = [
        update(-1, qty, sku_id=sku_id)
        for sku_id, qty in (("steady", 4), ("uneven", 4), ("stocked", 10))
    ]
    events_df = make_event_log(
        spark,
        [
            *steady_orders,
            order(-1, 20, sku_id="uneven"),
            order(0, 999, sku_id="uneven"),
            *stock_updates,
        ],
    )
    shortfalls_df = replenishment.compute_reorder_points(
        events_df, at(0), history_days=2, lead_days=1
    )
    assert rows(
        shortfalls_df, "sku_id", "daily_stddev", "reorder_point", "shortfall_qty"
    ) == [
        ("steady", 0.0, 10, 6),
        ("uneven", 10.0, 27, 23),
    ]


def test_stock_count_is_overdue_only_if_stock_moved_since_last_confirmation(spark):
    stock_updates = [
        update(-4 * SECONDS_PER_DAY, 5, sku_id=sku_id)
        for sku_id in ("moved", "idle", "counted")
    ]
    orders = [
        order(-SECONDS_PER_DAY, 1, sku_id=sku_id)
        for sku_id in ("moved", "counted", "new")
    ]
    snapshots_df = make_event_log(
        spark, [update(-2 * SECONDS_PER_DAY, 5, sku_id="counted")]
    )
    overdue_df = replenishment.find_overdue_counts(
        make_event_log(spark, stock_updates + orders), snapshots_df, at(0)
    )
    assert rows(overdue_df, "sku_id", "unconfirmed_hours") == [
        ("moved", 96),
        ("new", None),
    ]


def test_fill_rate_caps_allocations_at_ordered_qty(spark):
    orders = [order(0, 4, order_id=order_id) for order_id in ("over", "part", "none")]
    allocations = [
        event("ALLOCATED", SECONDS_PER_DAY, order_id=order_id, qty=qty)
        for order_id, qty in (("over", 9), ("part", 2))
    ]
    fill_rate_df = replenishment.fill_rate(make_event_log(spark, orders + allocations))
    assert rows(fill_rate_df) == [("F1", date(2025, 3, 1), 3, 1, 12, 6, 50.0)]
