"""Tests for backorder tracking, rebalancing and spillover allocation."""

from collections import defaultdict

import pytest

from stocktide.operators import backorders, rebalancing
from stocktide.operators.spillover import place_backorders
from stocktide.plans.fulfillment import backorder_spillover, distinct_orders_rollup
from stocktide.sources.tables import read_events, read_table
from tests.support import (
    assert_rows_equal,
    at,
    make_centers_df,
    event,
    make_event_log,
    collect_records,
    rows,
)

CENTER_REGIONS = {"F1": "WEST", "F2": "EAST", "F3": "WEST"}


def make_backorder(order_id, seconds, qty, **fields):
    return event("BACKORDERED", seconds, order_id=order_id, qty=qty, **fields)


def stock(fc_id, units, seconds=0):
    return event(
        "STOCK_UPDATE",
        seconds,
        fc_id=fc_id,
        available_qty=units,
        allocated_qty=0,
        atp_qty=units,
    )


def test_open_backorders_are_queued_by_earliest_event(spark, any_task_size):
    events = [
        make_backorder("second", 60, 2),
        make_backorder("first", 90, 9),
        make_backorder("first", 1, 5),
        make_backorder("met", 0, 1),
    ]
    events_df = make_event_log(
        spark, [*events, event("ALLOCATED", None, order_id="met")]
    )
    queue = rows(
        backorders.open_backorders(events_df, at(120)),
        "order_id",
        "age_minutes",
        "queue_place",
        "qty_ahead",
    )
    assert queue == [("first", 1, 1, 0), ("second", 1, 2, 5)]


def test_reroute_prefers_same_region_center_with_stock_at_backorder_time(
    spark, any_task_size
):
    events = [
        stock("F2", 50),
        stock("F3", 5),
        stock("F3", 0, 20),
        stock("unlisted", 99),
    ]
    events_df = make_event_log(
        spark,
        [
            *events,
            make_backorder("a", 10, 5),
            make_backorder("b", 20, 5),
            make_backorder("c", -1, 5),
        ],
    )
    options_df = rebalancing.find_reroute_options(
        events_df, make_centers_df(spark, CENTER_REGIONS)
    )
    assert rows(options_df, "event_seq", "option_count", "best_fc_id") == [
        (5, 2, "F3"),
        (6, 1, "F2"),
        (7, 0, None),
    ]


def test_transfer_plan_fills_largest_shortfall_from_largest_surplus_first(spark):
    balances = {"F1": 6, "F2": 3, "F3": -7, "F4": -5}
    events_df = make_event_log(
        spark, [stock(fc_id, units) for fc_id, units in balances.items()]
    )
    transfers_df = rebalancing.build_transfer_plan(
        events_df, make_centers_df(spark, dict.fromkeys(balances, "WEST"))
    )
    assert rows(transfers_df) == [
        ("A", "F1", "F3", 6),
        ("A", "F2", "F3", 1),
        ("A", "F2", "F4", 2),
    ]


def test_spillover_tries_home_region_before_other_regions(spark, any_task_size):
    requests = [
        make_backorder(order_id, 0, qty)
        for order_id, qty in (("a", 3), ("b", 3), ("c", 3), ("d", 3), ("e", 1))
    ]
    events_df = make_event_log(
        spark, [*requests, stock("F1", 4), stock("F2", 3), stock("F3", 3)]
    )
    placements = rows(
        place_backorders(events_df, make_centers_df(spark, CENTER_REGIONS)),
        "order_id",
        "placed_fc_id",
        "placed_round",
    )
    assert placements == [
        ("a", "F1", 1),
        ("b", "F3", 2),
        ("c", "F2", 3),
        ("d", None, None),
        ("e", "F1", 1),
    ]


def reference_spillover(events, regions):
    remaining_stock = {
        (e.sku_id, e.fc_id): e.atp_qty for e in events if e.atp_qty is not None
    }
    allocated_keys = {
        (e.order_id, e.sku_id) for e in events if e.event_type == "ALLOCATED"
    }
    requests = {}
    for e in events:
        line_key = e.order_id, e.sku_id
        is_request = (
            e.event_type == "BACKORDERED"
            and None not in line_key
            and (e.qty or 0) > 0
            and e.fc_id in regions
        )
        if is_request and line_key not in allocated_keys:
            requests.setdefault(line_key, e)
    placements = {}
    for attempt in range(len(regions)):
        for line_key, e in requests.items():
            same_region_fcs = sorted(
                fc_id for fc_id in regions if regions[fc_id] == regions[e.fc_id]
            )
            candidate_fc = list(
                dict.fromkeys([e.fc_id, *same_region_fcs, *sorted(regions)])
            )[attempt]
            if (
                line_key not in placements
                and remaining_stock.get((e.sku_id, candidate_fc), 0) >= e.qty
            ):
                remaining_stock[e.sku_id, candidate_fc] -= e.qty
                placements[line_key] = candidate_fc, attempt + 1
    return [
        (e.event_seq, *line_key, e.qty, *placements.get(line_key, (None, None)))
        for line_key, e in requests.items()
    ]


def assert_matches_reference_spillover(spark, data_dir):
    regions = dict(rows(read_table(spark, data_dir, "fulfillment_centers")))
    expected = reference_spillover(
        collect_records(read_events(spark, data_dir)), regions
    )
    assert_rows_equal(rows(backorder_spillover(spark, data_dir)), expected)


def test_spillover_matches_reference_on_messy_tables(spark, any_task_size, messy_dir):
    assert_matches_reference_spillover(spark, messy_dir)


def test_spillover_matches_reference_on_sample_tables(spark, data_root):
    assert_matches_reference_spillover(spark, f"{data_root}/sf0.01")


@pytest.mark.parametrize("tables", ["messy", "sample"])
def test_merged_sketches_approximate_exact_distinct_counts(
    spark, messy_dir, data_root, tables
):
    data_dir = messy_dir if tables == "messy" else f"{data_root}/sf0.1"
    events_by_group = defaultdict(list)
    for e in collect_records(
        read_events(spark, data_dir).where("event_type = 'BACKORDERED'")
    ):
        for group_key in (
            ("day", e.region, e.event_date),
            ("region", e.region, None),
            ("all", None, None),
        ):
            events_by_group[group_key].append(e)

    def approx_distinct(values):
        return pytest.approx(len(set(values) - {None}), rel=0.03)

    assert {
        row[:3]: row[3:] for row in rows(distinct_orders_rollup(spark, data_dir))
    } == {
        group_key: (
            len(events),
            approx_distinct(e.order_id for e in events),
            approx_distinct(e.sku_id for e in events),
        )
        for group_key, events in events_by_group.items()
    }
