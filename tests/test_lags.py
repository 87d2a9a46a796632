"""Lag metrics match across strategies: materialized pairs, in-task search, and multi-pass search."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest

from stocktide.operators.matches import Matches
from stocktide.settings import HOT_KEY_TIMESTAMPS, TILE_ROWS
from tests.support import assert_rows_equal, configured, event, make_event_log, rows

STRATEGY_CONFS = {
    "listed": {},
    "in tasks": {TILE_ROWS.key: 10},
    "in passes": {TILE_ROWS.key: 10, HOT_KEY_TIMESTAMPS.key: 1},
}


def moments(rng):
    order_ids = rng.choices(
        ["shared", "", None, *"abcdefgh"], [9, 6, 1, *[0.5] * 8], k=70
    )
    times = [0, 1, 60, None, *rng.sample(range(-100_000, 100_000), 20)]
    return [
        (order_id, rng.choice(times), rng.choice(["F1", "F2", None]))
        for order_id in order_ids
    ]


ORDER_LINES = [
    *moments(Random(1)),
    ("shared", None, "only untimed"),
    *[("never allocated", 5, "F3")] * 12,
]
ALLOCATIONS = moments(Random(2))


def expected_lags_per_center():
    lags_by_fc = defaultdict(list)
    for order_id, ordered_at, fc_id in ORDER_LINES:
        for allocated_order_id, allocated_at, _ in ALLOCATIONS:
            if (
                order_id is not None
                and allocated_order_id == order_id
                and allocated_at is not None
            ):
                lags_by_fc[fc_id].append(
                    None if ordered_at is None else allocated_at - ordered_at
                )
    return lags_by_fc


@pytest.fixture
def lags(request, spark, monkeypatch):
    # Lower the threshold so that both dense and sparse day pairs are covered.
    monkeypatch.setattr("stocktide.operators.crowded_orders._DENSE_PAIRS", 20)
    events = [
        event(event_type, seconds, order_id=order_id, fc_id=fc_id, qty=1, atp_qty=1)
        for event_type, records in (
            ("ORDER_CREATED", ORDER_LINES),
            ("ALLOCATED", ALLOCATIONS),
        )
        for order_id, seconds, fc_id in records
    ]
    with configured(spark, STRATEGY_CONFS[request.param]):
        matched_lags = Matches.of(make_event_log(spark, events)).lags()
        assert (matched_lags.crowded is None) == (request.param == "listed")
        yield matched_lags


@pytest.mark.parametrize("lags", STRATEGY_CONFS, indirect=True)
def test_counts_totals_and_quantiles(lags):
    expected = []
    for fc_id, fc_lags in expected_lags_per_center().items():
        non_null = sorted(lag for lag in fc_lags if lag is not None)
        quantiles = [
            non_null[(len(non_null) * percent + 99) // 100 - 1] if non_null else None
            for percent in (50, 95)
        ]
        expected.append(
            (
                fc_id,
                len(fc_lags),
                len(non_null),
                sum(non_null) if non_null else None,
                *quantiles,
            )
        )
    summary_df = lags.summary(["fc_id"], {"p50": 0.5, "p95": 0.95})
    assert_rows_equal(
        rows(
            summary_df, "fc_id", "pair_count", "timed_count", "lag_total", "p50", "p95"
        ),
        expected,
    )


@pytest.mark.parametrize("lags", ["listed", "in tasks"], indirect=True)
def test_minute_bins(lags):
    bins = (
        (fc_id, lag // 300 * 5)
        for fc_id, fc_lags in expected_lags_per_center().items()
        for lag in fc_lags
        if lag is not None
    )
    assert_rows_equal(
        rows(lags.minute_bins(["fc_id"], width=5)),
        [(*key, count) for key, count in Counter(bins).items()],
    )


@pytest.mark.parametrize("lags", ["listed", "in tasks"], indirect=True)
def test_log_sums(lags):
    valid_lags = {
        fc_id: [lag for lag in fc_lags if lag is not None and lag >= 0]
        for fc_id, fc_lags in expected_lags_per_center().items()
    }
    expected = {
        fc_id: (len(fc_lags), pytest.approx(sum(map(math.log1p, fc_lags))))
        for fc_id, fc_lags in valid_lags.items()
        if fc_lags
    }
    assert {
        fc_id: (count, total) for fc_id, count, total in rows(lags.log_sums(["fc_id"]))
    } == expected


def test_hot_key_with_three_daily_events_for_a_year(spark):
    daily_events = (("ORDER_CREATED", 0), ("ALLOCATED", 30), ("ALLOCATED", 90))
    events = [
        event(event_type, day * 86_400 + offset, order_id="x", qty=1, atp_qty=1)
        for day in range(365)
        for event_type, offset in daily_events
    ]
    with configured(spark, STRATEGY_CONFS["in tasks"]):
        lags = Matches.of(make_event_log(spark, events)).lags()
        bins = dict(rows(lags.minute_bins(["fc_id"]), "lag_bin_minutes", "pair_count"))
        assert bins == {
            days * 1440 + minute: 365 - abs(days)
            for days in range(-364, 365)
            for minute in (0, 1)
        }
        assert rows(lags.log_sums(["fc_id"]), "pairs") == [(365 * 366,)]
