"""Tests for the physical plan properties that jobs need to scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, timestamp_seconds

from stocktide.operators.matches import Matches
from stocktide.operators.quality import deduplicate
from stocktide.operators.views import Views, create_single_view
from stocktide.plans import dashboard, metrics, stock
from stocktide.settings import TASK_ROWS
from stocktide.sources.archive import append_to_archive, read_archive
from tests.support import (
    at,
    configured,
    event,
    make_event_log,
    get_physical_plan,
    recorded_events,
    rows,
    get_task_metrics,
)


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_stock_out_filters_are_pushed_down(spark, messy_dir):
    plan = get_physical_plan(metrics.stock_outs(spark, messy_dir))
    assert (
        "EqualTo(event_type,STOCK_UPDATE)" in plan
        and "EqualTo(available_qty,0)" in plan
    )
    assert "partial_count" in plan and "order_id" not in plan


@pytest.mark.parametrize(
    ("query", "most_shuffles"),
    [
        (metrics.stock_outs, 1),
        (metrics.inventory_accuracy, 1),
        (metrics.backorders, 2),
        (metrics.allocation_success_5m, 3),
        (metrics.allocation_lag, 4),
        (stock.stock_ledger, 1),
        (stock.ledger_drift, 1),
        (stock.position_history, 1),
        (dashboard.scoped_events, 0),
    ],
)
def test_core_queries_run_in_jvm_within_shuffle_limit(
    spark, messy_dir, query, most_shuffles
):
    plan = get_physical_plan(query(spark, messy_dir))
    assert count_shuffles(plan) <= most_shuffles
    assert not re.search("Python|Arrow|SinglePartition|reason", plan)


def test_hot_key_pairs_are_counted_without_being_materialized(spark):
    base_df = spark.range(400_000).withColumn(
        "event_type", explode(lit(["ORDER_CREATED", "ALLOCATED"]))
    )
    hot_key_cols = {
        "order_id": lit("one"),
        "qty": lit(1),
        "atp_qty": lit(1),
        "fc_id": lit("F1"),
    }
    events_df = base_df.withColumns(
        {"event_seq": col("id"), "event_time": timestamp_seconds("id"), **hot_key_cols}
    )
    matches = Matches.of(events_df, ["fc_id"])
    assert matches.listed.isEmpty()
    assert rows(matches.counts().agg(F.sum("pair_count"), F.sum("success_count"))) == [
        (400_000**2, 400_000 * 601 - 600 * 601 // 2)
    ]
    assert rows(
        matches.lags().summary(["fc_id"], {"median": 0.5, "most": 1}), "median", "most"
    ) == [(0, 399_999)]


@pytest.mark.parametrize("resends", [1, 10_000])
def test_deduplication_keeps_task_size_bounded(spark, tmp_path, resends):
    events = [
        event("ALLOCATED", 0, qty=qty) for qty in [*range(20_000), *[None] * resends, 7]
    ]
    make_event_log(spark, events).coalesce(1).write.parquet(str(tmp_path / "log"))
    with configured(spark, {TASK_ROWS.key: 1_000}), recorded_events(
        spark, tmp_path / "events", "TaskEnd"
    ) as task_events:
        deduplicated = rows(
            deduplicate(spark.read.parquet(str(tmp_path / "log"))),
            "event_seq",
            "qty",
            "copies",
        )
    assert deduplicated == [
        *((qty + 1, qty, 1 + (qty == 7)) for qty in range(20_000)),
        (20_001, None, resends),
    ]
    assert (
        max(get_task_metrics(task_events, "Shuffle Read Metrics", "Total Records Read"))
        < 1_500
    )


def test_global_sku_ranking_avoids_single_partition(spark, messy_dir):
    assert "SinglePartition" not in get_physical_plan(
        stock.sku_abc_classes(spark, messy_dir)
    )


def test_top_n_queries_apply_limit_before_shuffle(spark, messy_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        metrics.top_backorders(spark, messy_dir)
    )
    assert re.search(
        r"row_number\(\), 20, Partial",
        get_physical_plan(dashboard.top_backorder_skus(spark, messy_dir)),
    )


def test_views_prune_archive_date_partitions(spark, tmp_path):
    append_to_archive(make_event_log(spark, [event("ALLOCATED", 0)]), str(tmp_path))
    filtered_df = read_archive(spark, str(tmp_path)).where(
        Views.of(create_single_view(spark, at(0))).on_dates()
    )
    assert re.search(
        r"PartitionFilters: \[.*unix_date\(event_date", get_physical_plan(filtered_df)
    )
