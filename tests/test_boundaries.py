"""Hand-computed boundary cases for the named queries: thresholds, deadlines and window bounds."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from stocktide.plans.registry import get_named_queries
from stocktide.sources.tables import TABLE_SCHEMAS
from tests.support import make_arrow_table, at, event, rows

HOUR, DAY = 3_600, 86_400
FIRST_DAY = date(2025, 3, 1)
SECOND_DAY = date(2025, 3, 2)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a named query over the given events, messages and views and collects its rows."""

    def run_query(query_name, events=(), messages=(), views=()):
        tables = {
            "inventory_events": [
                {"event_seq": seq, **fields} for seq, fields in enumerate(events, 1)
            ],
            "topic_messages": [
                {"msg_offset": offset, **fields}
                for offset, fields in enumerate(messages)
            ],
            "dashboard_views": [
                {
                    "view_id": view_id,
                    "as_of": at(900),
                    "lookback_minutes": 15,
                    "fc_id": fc_id,
                }
                for view_id, fc_id in enumerate(views, 1)
            ],
        }
        for table_name, records in tables.items():
            pq.write_table(
                make_arrow_table(records, TABLE_SCHEMAS[table_name]),
                tmp_path / f"{table_name}.parquet",
            )
        return rows(get_named_queries()[query_name](spark, str(tmp_path)))

    return run_query


def order(order_id, seconds, *lags, **fields):
    """Build an order line and one allocation per lag. The line has enough stock unless ``fields`` overrides it."""
    order_line = event(
        "ORDER_CREATED",
        seconds,
        **{"order_id": order_id, "qty": 1, "atp_qty": 1, **fields},
    )
    return [
        order_line,
        *(
            event(
                "ALLOCATED",
                seconds + lag,
                order_id=order_id,
                sku_id=order_line["sku_id"],
            )
            for lag in lags
        ),
    ]


def orders(count, seconds, *lags, **fields):
    return [
        row
        for n in range(count)
        for row in order(f"{n} {seconds} {lags} {fields}", seconds, *lags, **fields)
    ]


def make_backorder(order_id, seconds=0, **fields):
    return event("BACKORDERED", seconds, order_id=order_id, **fields)


def make_message(payload, sent_seconds=0, partition=0, **fields):
    return {
        "msg_partition": partition,
        "msg_time": at(sent_seconds),
        "msg_value": json.dumps(payload).encode(),
        **fields,
    }


def test_success_rate_of_exactly_95_percent_is_on_track(answer):
    on_target = (
        orders(19, 900, 600) + orders(1, 1, 601) + orders(5, 0) + orders(3, 900 - DAY)
    )
    below_target = orders(189, 1, 0, fc_id="F2") + orders(11, 1, -1, fc_id="F2")
    assert answer(
        "kpi_success_rate", on_target + below_target, views=["F1", "F2", "F3"]
    ) == [
        (1, 20, 19, 95.0, 76.0, True),
        (2, 200, 189, 94.5, 94.5, False),
        (3, 0, 0, None, None, None),
    ]


def test_only_negative_inventory_within_view_needs_review(answer):
    readings = [
        (0, -1, "F2"),
        (1, -1, "F1"),
        (900, -1, "F1"),
        (5, -1, None),
        (5, 0, "F2"),
        (901, -1, "F2"),
    ]
    events = [
        event("ALLOCATED", seconds, available_qty=units, fc_id=fc_id)
        for seconds, units, fc_id in readings
    ]
    assert answer("kpi_negative_inventory", events, views=[None, "F2"]) == [
        (1, 3, 1, True),
        (2, 0, 0, False),
    ]


def test_p95_lag_of_exactly_ten_minutes_misses_target(answer):
    events = (
        orders(18, 1, 6)
        + orders(1, 1, 600)
        + orders(1, 1, 9_000)
        + orders(1, 1, 599, fc_id="F2")
    )
    assert answer("kpi_p95_lag", events, views=["F1", "F2"]) == [
        (1, 20, 10.0, False),
        (2, 1, 599 / 60, True),
    ]


def test_trend_bucket_start_is_inclusive(answer):
    events = (
        orders(1, 0, 1) + orders(2, 299, 1) + orders(1, 299) + orders(1, 300, 1, 601)
    )
    assert answer("success_trend", events, views=[None]) == [
        (1, at(0), 3, 2, 66.67),
        (1, at(300), 2, 1, 50.0),
    ]


def test_deduplication_compares_all_fields_as_text(answer):
    original = event("ALLOCATED", 0)
    events = [
        original,
        {**original, "reason": ""},
        {**original, "event_ts": "2025-03-01T10:00:00Z"},
        original,
    ]
    assert [(row[0], row[-1]) for row in answer("event_dedup", events)] == [
        (1, 2),
        (2, 1),
        (3, 1),
    ]


def test_detects_each_order_anomaly_type(answer):
    events = [
        make_backorder(""),
        *order("idle", 0),
        *order("twice", 1, 0, -0.5),
        *order("far", 0, 0, fc_id="F2"),
    ]
    assert answer("order_event_anomalies", events) == [
        ("", "no_order", 1),
        ("far", "other_fc", 1),
        ("idle", "no_outcome", 1),
        ("twice", "allocated_early", 1),
        ("twice", "extra_allocation", 1),
    ]


def test_delay_of_exactly_900_seconds_is_not_late(answer):
    arrivals = [(1_000, 999, 0), (100, 1_000, 0), (99, 1_000, 0), (0, 0, 1)]
    messages = [
        make_message(event("ALLOCATED", seconds), sent_seconds, partition)
        for seconds, sent_seconds, partition in arrivals
    ]
    assert answer("arrival_lateness", messages=messages) == [("F1", 4, 1, 1, 901, 1)]


def test_delivery_audit_reports_no_gap_between_offsets_63_and_64(answer):
    messages = [
        make_message(offset, msg_offset=offset, msg_key=b"")
        for offset in (62, 63, 64, 66, 127, 129)
    ]
    messages += [
        make_message(62, partition=1, msg_offset=0),
        make_message(0, partition=1, msg_offset=1, msg_value=None),
    ]
    assert answer("topic_delivery_audit", messages=messages) == [
        (0, 6, 62, 129, 3, 0, 0, 0),
        (1, 2, 0, 1, 0, 2, 1, 1),
    ]


def test_adjustment_from_exactly_zero_counts_as_turning_stock_negative(answer):
    adjustments = [
        (0, -3, -3),
        (1, -3, -4),
        (2, -3, 0),
        (3, None, 1),
        (14 * HOUR, 4, 4),
    ]
    events = [
        event("INVENTORY_ADJUSTMENT", seconds, qty=qty, available_qty=on_hand)
        for seconds, qty, on_hand in adjustments
    ]
    expected = [("F1", FIRST_DAY, 4, 9, 0, 1, -9), ("F1", SECOND_DAY, 1, 0, 4, 0, -5)]
    assert answer("cycle_count_shrinkage", events) == expected


def test_days_of_cover_uses_seven_day_window_with_inclusive_end(answer):
    window_end = 8 * DAY + 14 * HOUR
    order_lines = [
        (window_end - 7 * DAY, 100, 1),
        (window_end - 7 * DAY + 1, 4, 2),
        (window_end, 10, 6),
        (window_end + 1, 100, 9),
    ]
    events = [
        event("ORDER_CREATED", seconds, qty=qty, atp_qty=atp)
        for seconds, qty, atp in order_lines
    ]
    assert answer("days_of_cover", events) == [("A", "F1", 6, 14, 3.0)]


def test_scorecard_difference_of_exactly_five_is_not_a_mismatch(answer):
    readings = [(0, "F1"), (0, "F1"), (0, None), (5, "F1"), (6, "F1"), (-1, "F2")]
    events = [
        event("STOCK_UPDATE", 0, available_qty=units, fc_id=fc_id)
        for units, fc_id in readings
    ]
    events += [
        make_backorder("b", qty=7),
        *order("a", 0, 600, 601),
        *order("untimed", None),
        *order("idle", 0),
    ]
    assert answer("sku_health_scorecard", events) == [("A", 3, 1, 7, 1, 1, 4, 25.0)]


def test_backorder_recovery_24_hour_limit_is_inclusive(answer):
    lags = {"at once": 0, "on the edge": DAY, "beyond": DAY + 1, "before": -1}
    events = [
        row
        for order_id, lag in lags.items()
        for row in (
            make_backorder(order_id),
            event("ALLOCATED", lag, order_id=order_id),
        )
    ]
    assert answer("backorder_recovery", events) == [("F1", FIRST_DAY, 4, 3, 2, DAY)]


def test_sla_miss_is_attributed_to_first_matching_cause(answer):
    events = (
        order("met", 0, 600, qty=2)
        + order("short", 0, 601, qty=2)
        + order("slow", 0, -1, 601)
    )
    events += [
        *order("early", 0, -1),
        make_backorder("early"),
        *order("held", 0),
        make_backorder("held"),
        *order("idle", 0),
    ]
    causes = ("backordered", "bad_clock", "no_outcome", "no_stock", "slow")
    assert answer("sla_miss_causes", events) == [
        ("F1", cause, 1, 20.0) for cause in causes
    ]


def test_rollup_rates_are_computed_from_summed_counts(answer):
    assert answer(
        "success_rollup", orders(1, 14 * HOUR - 1, 600) + orders(3, 14 * HOUR, 601)
    ) == [
        ("all", None, None, None, 4, 1, 25.0),
        ("day", "WEST", "F1", FIRST_DAY, 1, 1, 100.0),
        ("day", "WEST", "F1", SECOND_DAY, 3, 0, 0.0),
        ("fc", "WEST", "F1", None, 4, 1, 25.0),
        ("region", "WEST", None, None, 4, 1, 25.0),
    ]


def test_rolling_window_excludes_bucket_exactly_24_hours_old(answer):
    assert answer(
        "success_rolling_24h",
        orders(1, 0, 1) + orders(3, DAY - 300) + orders(2, DAY, 1),
    ) == [
        ("F1", at(0), 1, 100.0, 1, 100.0),
        ("F1", at(DAY - 300), 3, 0.0, 4, 25.0),
        ("F1", at(DAY), 2, 100.0, 5, 40.0),
    ]


def test_alert_requires_five_current_and_baseline_orders_and_z_score_above_three(
    answer,
):
    # Per center: (first-hour successes, first-hour misses, time of the later misses, number of later misses).
    cases = {
        "F1": (5, 0, DAY, 5),
        "few now": (5, 0, DAY, 4),
        "few then": (4, 0, DAY, 5),
    }
    cases |= {
        "too long ago": (5, 0, DAY + HOUR, 5),
        "exactly three": (3, 3, DAY, 9),
        "just above": (3, 3, DAY, 10),
    }
    events = []
    for fc_id, (successes, misses, later_seconds, later_misses) in cases.items():
        events += (
            orders(successes, 0, 1, fc_id=fc_id)
            + orders(misses, 0, fc_id=fc_id)
            + orders(later_misses, later_seconds, fc_id=fc_id)
        )
    assert answer("success_drop_alerts", events) == [
        ("F1", at(DAY), 5, 5, pytest.approx(100 / 7), pytest.approx(30**0.5)),
        ("just above", at(DAY), 10, 10, 50.0, pytest.approx(10**0.5)),
    ]


def test_lag_percentiles_use_nearest_rank(answer):
    events = order("a", 0, *range(-60, 99 * 60, 60))
    assert [row[3:] for row in answer("lag_percentile_rollup", events)] == [
        (100, 48.0, 93.0, 97.0)
    ] * 3


def test_event_belongs_to_three_sliding_windows(answer):
    messages = [
        make_message(make_backorder("a", 299, qty=2)),
        make_message(event("STOCK_UPDATE", 300, available_qty=0)),
    ]
    assert answer("stream_sliding_overview", messages=messages) == [
        (at(start), at(start + 900), "F1", 0, 0, stock_outs, units, 0)
        for start, stock_outs, units in (
            (-600, 0, 2),
            (-300, 1, 2),
            (0, 1, 2),
            (300, 1, 0),
        )
    ]


def test_current_positions_break_event_time_ties_by_latest_message(answer):
    readings = [(5, 9, 1), (5, 9, 1), (5, 9, 0), (5, 8, 2), (4, 99, 3)]
    messages = [
        make_message(
            event("ALLOCATED", seconds, available_qty=index), sent_seconds, partition
        )
        for index, (seconds, sent_seconds, partition) in enumerate(readings)
    ]
    assert answer("stream_current_positions", messages=messages) == [
        ("A", "F1", at(5), "ALLOCATED", 1, None, None)
    ]


def test_allocation_rule_is_audited_per_order_line_without_deadline(answer):
    low_stock = {"qty": 5, "atp_qty": 2}
    events = order("1", 0, 601, fc_id="allocated late", **low_stock)
    events += [
        *order("2", 0, fc_id="refused"),
        make_backorder("2"),
        *order("2", 0, 1, sku_id="B", fc_id="siblings"),
    ]
    events += [
        *order("3", 0, 1, fc_id="oversold", **low_stock),
        make_backorder("3", sku_id="B"),
    ]
    events += order("4", 0, fc_id="never allocated", **low_stock) + order(
        "4", 0, 1, sku_id="B", fc_id="siblings"
    )
    assert answer("allocation_rule_audit", events) == [
        ("allocated late", 1, 1, 3, 0, 0),
        ("never allocated", 1, 0, 0, 0, 0),
        ("oversold", 1, 1, 3, 0, 0),
        ("refused", 1, 0, 0, 1, 1),
        ("siblings", 2, 0, 0, 0, 0),
    ]
