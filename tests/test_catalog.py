"""Tests for publishing metric tables and reading them by their public names."""

import json

import pytest

from stocktide import catalog
from stocktide.errors import InvalidArgumentError, NotPublishedError, UnknownMetricError
from stocktide.jobs.publish import publish_metric, publish_metrics
from stocktide.sources.tables import read_events
from tests.support import event, make_event_log, collect_in_order, rows


def make_stock_out(sku_id, seconds):
    return event("STOCK_UPDATE", seconds, sku_id=sku_id, available_qty=0)


def publish_stock_outs(spark, output_dir, *events):
    publish_metric(make_event_log(spark, events), str(output_dir), "stock-outs")


def test_read_top_orders_by_rank_with_nulls_last(spark, tmp_path):
    readings = [
        ("untimed", None),
        (None, 0),
        ("b", 0),
        ("B", 0),
        ("later", 9),
        ("twice", 0),
        ("twice", 0),
    ]
    publish_stock_outs(
        spark, tmp_path, *(make_stock_out(*reading) for reading in readings)
    )
    ranked_rows = collect_in_order(
        catalog.read_top(spark, str(tmp_path), "stock-outs", 500), "sku_id"
    )
    assert [sku_id for (sku_id,) in ranked_rows] == [
        "twice",
        "later",
        "B",
        "b",
        None,
        "untimed",
    ]
    assert collect_in_order(
        catalog.read_top(spark, str(tmp_path), "stock-outs", 1), "sku_id"
    ) == [("twice",)]


def test_republishing_overwrites_existing_rows(spark, tmp_path):
    publish_stock_outs(spark, tmp_path, make_stock_out("old", 0))
    publish_stock_outs(spark, tmp_path, make_stock_out("new", 0))
    assert collect_in_order(
        catalog.read_metric(spark, str(tmp_path), "stock-outs"), "sku_id"
    ) == [("new",)]


@pytest.mark.parametrize("limit", [0, -1, 501, "50", 2.0, True, None])
def test_read_top_rejects_invalid_limit(spark, tmp_path, limit):
    with pytest.raises(InvalidArgumentError):
        catalog.read_top(spark, str(tmp_path), "stock-outs", limit)


def test_unknown_and_unpublished_metrics_raise_different_errors(spark, tmp_path):
    with pytest.raises(UnknownMetricError, match="stock-outs"):
        catalog.read_top(spark, str(tmp_path), "stock_outs")
    with pytest.raises(NotPublishedError):
        catalog.read_top(spark, str(tmp_path), "stock-outs")


def test_json_preserves_nulls_and_fractional_seconds(spark, tmp_path):
    publish_stock_outs(spark, tmp_path, make_stock_out(None, 0.000125))
    expected_row = {
        "sku_id": None,
        "fc_id": "F1",
        "region": "WEST",
        "stock_out_count": 1,
        "last_stock_out_time": "2025-03-01T10:00:00.000125Z",
    }
    document = json.loads(catalog.top_as_json(spark, str(tmp_path), "stock-outs"))
    assert document == {"table": "stock-outs", "count": 1, "rows": [expected_row]}


def test_every_metric_is_listed_and_serializes_to_json(spark, messy_dir, tmp_path):
    publish_metrics(read_events(spark, messy_dir), str(tmp_path))
    assert catalog.published_metrics(spark, str(tmp_path)) == sorted(catalog.METRICS)
    for name in catalog.METRICS:
        document = json.loads(catalog.top_as_json(spark, str(tmp_path), name, limit=3))
        assert [list(row) for row in document["rows"]] == [
            catalog.read_metric(spark, str(tmp_path), name).columns
        ] * 3


@pytest.mark.parametrize("copies", [0, 2])
def test_published_metrics_match_individually_computed_metrics(
    spark, any_task_size, tmp_path, copies
):
    edge_case_events = [
        event(
            event_type,
            seconds,
            order_id=key,
            sku_id=key,
            qty=1,
            atp_qty=1,
            available_qty=on_hand,
        )
        for event_type in (
            "ORDER_CREATED",
            "ALLOCATED",
            "BACKORDERED",
            "STOCK_UPDATE",
            None,
        )
        for key in ("a", "", None)
        for seconds, on_hand in ((0, 0), (60, None), (None, -9))
    ]
    events_df = make_event_log(spark, edge_case_events * copies)
    publish_metrics(events_df, str(tmp_path))
    for name, metric in catalog.METRICS.items():
        assert rows(catalog.read_metric(spark, str(tmp_path), name)) == rows(
            metric.compute(events_df)
        )
