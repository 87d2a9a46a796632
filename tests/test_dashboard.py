"""Tests for dashboard views, panels and the fulfillment center lookup."""

import pytest
from pyspark.errors import SparkRuntimeException

from stocktide.jobs.dashboard import PANELS, refresh_dashboard
from stocktide.operators import panels
from stocktide.operators.quality import with_region
from stocktide.operators.views import Views, create_single_view
from stocktide.plans import dashboard_sql
from stocktide.sources.archive import append_to_archive
from stocktide.sources.batch import load_events
from stocktide.sources.tables import read_events, read_table
from tests.support import (
    assert_matches_sql,
    at,
    make_centers_df,
    event,
    make_event_log,
    collect_in_order,
    rows,
)


def covered(spark, events, **filters):
    view = Views.of(create_single_view(spark, at(900), **filters))
    return [
        seq for (seq,) in rows(view.cover(make_event_log(spark, events)), "event_seq")
    ]


def test_view_window_excludes_start_and_includes_end(spark):
    assert covered(
        spark,
        [event("ALLOCATED", seconds) for seconds in (0, 0.001, 900, 900.001, None)],
    ) == [2, 3]


@pytest.mark.parametrize(
    ("search", "found"), [("öl", [1]), ("_%", [2]), ("ΟΔΟΣ", [3]), ("", [1, 2, 3])]
)
def test_sku_search_is_literal_and_case_insensitive(spark, search, found):
    events = [
        event("ALLOCATED", 1, sku_id=sku_id)
        for sku_id in ("SKU-ÖL", "SKU_%", "οδοσα", None)
    ]
    assert covered(spark, events, sku_search=search) == found


def test_rankings_sort_descending_and_break_ties_by_sku(spark):
    skus = ["b", None, "a", "c", "c"]
    events_df = make_event_log(
        spark,
        [
            event("STOCK_UPDATE", 61.9, sku_id=sku_id, available_qty=0)
            for sku_id in skus
        ],
    )
    view = Views.of(create_single_view(spark, at(900)))
    assert rows(panels.top_stock_out_skus(events_df, view, count=3)) == [
        (0, 1, "c", 2),
        (0, 2, "a", 1),
        (0, 3, "b", 1),
    ]
    assert collect_in_order(panels.stock_out_details(events_df, view))[0] == (
        0,
        "c",
        "F1",
        2,
        "10:01:01",
    )


def test_refresh_from_archive_overwrites_every_panel(spark, messy_dir, tmp_path):
    append_to_archive(read_events(spark, messy_dir), str(tmp_path))
    events_df = load_events(spark, "archive", str(tmp_path))
    output_dir = str(tmp_path / "panels")
    for views_df in (
        create_single_view(spark, at(10**6), 10**5),
        read_table(spark, messy_dir, "dashboard_views"),
    ):
        refresh_dashboard(events_df, views_df, output_dir, prune_dates=True)
    for panel in PANELS:
        assert_matches_sql(
            spark.read.parquet(f"{output_dir}/{panel}"),
            messy_dir,
            getattr(dashboard_sql, panel.upper()),
        )


def test_strict_lookup_raises_error_naming_unknown_center(spark):
    centers_df = make_centers_df(spark, {"F1": "EAST"})
    events_df = make_event_log(
        spark, [event("ALLOCATED", 0), event("ALLOCATED", 0, fc_id="F9")]
    )
    lenient_df = with_region(events_df, centers_df, strict=False)
    assert rows(lenient_df, "region", "status") == [
        ("EAST", "corrected"),
        (None, "unknown_fc"),
    ]
    with pytest.raises(SparkRuntimeException, match="Unknown fulfillment center: F9"):
        with_region(events_df, centers_df).select("event_seq").collect()
