"""Tests for the stock ledger and order allocation rule."""

from collections import defaultdict
from random import Random
from unittest.mock import patch

import pytest

from stocktide.operators import claims, ledger
from stocktide.settings import SLICE_ROWS
from tests.support import at, configured, event, make_event_log, rows


def update(seconds, available, allocated=0, **fields):
    return event(
        "STOCK_UPDATE",
        seconds,
        available_qty=available,
        allocated_qty=allocated,
        **fields,
    )


def test_updates_reset_balance_and_movements_apply_deltas(spark, any_task_size):
    events = [
        update(30, 7, 1),
        event("ALLOCATED", 10, qty=3),
        event("INVENTORY_ADJUSTMENT", 20, qty=-8),
    ]
    events_df = make_event_log(
        spark, [*events, update(0, 10, 2), update(None, 99), update(5, 99, fc_id=None)]
    )
    assert rows(
        ledger.with_ledger(events_df),
        "event_time",
        "ledger_available",
        "ledger_allocated",
        "ledger_atp",
    ) == [
        (at(0), 10, 2, 8),
        (at(10), 10, 5, 5),
        (at(20), 2, 5, 0),
        (at(30), 7, 1, 6),
    ]


def test_missing_event_is_reported_as_drift(spark):
    readings = [
        event("ORDER_CREATED", seconds, available_qty=qty)
        for seconds, qty in ((1, 15), (2, 14), (3, 11))
    ]
    assert rows(
        ledger.ledger_drift(make_event_log(spark, [update(0, 20), *readings]))
    ) == [("A", "F1", 4, 2, at(2), 9)]


def test_smaller_order_can_be_allocated_after_backorder(spark, any_task_size):
    events_df = make_event_log(
        spark,
        [update(0, 5), *(event("ORDER_CREATED", 1, qty=qty) for qty in (3, 4, 2, 1))],
    )
    assert rows(
        ledger.allocate_orders(events_df),
        "event_seq",
        "atp_before",
        "decision",
        "reason",
    ) == [
        (2, 5, "ALLOCATED", None),
        (3, 2, "BACKORDERED", "INSUFFICIENT_ATP"),
        (4, 2, "ALLOCATED", None),
        (5, 0, "BACKORDERED", "INSUFFICIENT_ATP"),
    ]


def reference_ledger_decisions(events):
    stock_by_sku = defaultdict(lambda: {"available": 0, "allocated": 0})
    for seq, record in enumerate(events, 1):
        position = stock_by_sku[record["sku_id"]]
        qty = record.get("qty") or 0
        if record["event_type"] == "STOCK_UPDATE":
            position.update(
                available=record["available_qty"] or 0,
                allocated=record["allocated_qty"],
            )
        elif record["event_type"] == "INVENTORY_ADJUSTMENT":
            position["available"] += qty
        else:
            atp_qty = max(position["available"] - position["allocated"], 0)
            position["allocated"] += qty if atp_qty >= qty else 0
            yield seq, atp_qty, "ALLOCATED" if atp_qty >= qty else "BACKORDERED"


@pytest.mark.parametrize("share_of_updates", [0, 0.05])
def test_decisions_match_sequential_reference(spark, any_task_size, share_of_updates):
    rng = Random(5)

    def make_random_event(seconds):
        sku_id = rng.choice("AAAABC")
        if rng.random() < share_of_updates:
            return update(
                seconds, rng.choice((None, 0, 12, 30)), rng.randrange(5), sku_id=sku_id
            )
        if rng.random() < 0.2:
            return event(
                "INVENTORY_ADJUSTMENT",
                seconds,
                qty=rng.randrange(-6, 25),
                sku_id=sku_id,
            )
        return event(
            "ORDER_CREATED",
            seconds,
            qty=rng.choice((None, -1, 0, 1, 2, 3, 5, 9)),
            sku_id=sku_id,
        )

    events = [make_random_event(i // 3) for i in range(300)]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        decisions = rows(
            ledger.allocate_orders(make_event_log(spark, events)),
            "event_seq",
            "atp_before",
            "decision",
        )
    assert decisions == list(reference_ledger_decisions(events))


@pytest.mark.parametrize(
    ("partitions", "unit", "range_passes"), [(4, 1, 1), (16, 1, 1), (4, 100_003, 2)]
)
def test_carryover_balance_does_not_require_one_pass_per_slice(
    spark, partitions, unit, range_passes
):
    rng, events = Random(1), []
    for seconds in range(2_000):
        events.append(event("ORDER_CREATED", seconds, qty=144 * unit))
        events.append(
            event("INVENTORY_ADJUSTMENT", seconds, qty=rng.randint(1, 12) * unit)
        )
    with (
        configured(
            spark, {SLICE_ROWS.key: 20, "spark.sql.shuffle.partitions": partitions}
        ),
        patch.object(
            claims, "_try_openings", wraps=claims._try_openings
        ) as openings_spy,
        patch.object(claims, "_try_ranges", wraps=claims._try_ranges) as ranges_spy,
    ):
        decisions = rows(
            ledger.allocate_orders(make_event_log(spark, events)),
            "event_seq",
            "atp_before",
            "decision",
        )
    assert decisions == list(reference_ledger_decisions(events))
    assert (openings_spy.call_count, ranges_spy.call_count) == (1, range_passes)
