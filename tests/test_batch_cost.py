"""What jobs read and join, as Spark's event log tells it."""

import os
from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest

from stocktide.catalog import read_metric
from stocktide.jobs.publish import publish_metrics
from stocktide.parallel import run_concurrently
from stocktide.plans.metrics import batch_metrics_publish
from stocktide.sources.batch import load_events
from stocktide.sources.tables import TABLE_SCHEMAS, stream_log
from stocktide.streaming.orders import LiveBreaches, LiveLag, LiveSuccess
from tests.support import (
    make_arrow_table,
    at,
    configured,
    event,
    make_event_log,
    recorded_events,
    rows,
    get_task_metrics,
)

LINES, DAY = 150, 86_400

# Pages this short let a filter skip parts of a small file, as it would of a large one.
SMALL_DATA_CONF = {
    "spark.sql.shuffle.partitions": 1,
    "spark.sql.adaptive.enabled": False,
    "parquet.page.row.count.limit": 100,
}


def write_batches(folder, batches, apart):
    """Log files of equal size, ``apart`` seconds from each other: one crowded id, and one order that is left open."""
    folder.mkdir()
    for batch in range(batches):
        start = batch * apart
        events = [
            *(
                event("ORDER_CREATED", start + n, order_id="crowded", qty=1, atp_qty=1)
                for n in range(LINES)
            ),
            *(
                event("ALLOCATED", start + LINES + n, order_id="crowded")
                for n in range(LINES)
            ),
            event(
                "ORDER_CREATED", start, order_id=f"open {batch:02}", qty=1, atp_qty=1
            ),
        ]
        numbered = (
            {"event_seq": seq, **fields}
            for seq, fields in enumerate(events, batch * len(events))
        )
        pq.write_table(
            make_arrow_table(numbered, TABLE_SCHEMAS["inventory_events"]),
            folder / f"{batch}.parquet",
        )
        os.utime(folder / f"{batch}.parquet", (10**9 + batch,) * 2)
    return str(folder)


def count_rows_read(log):
    """Rows read from files, per query id and batch."""
    batch_of_stage, read = {}, Counter()
    for entry in log:
        if "streaming.sql.batchId" in (properties := entry.get("Properties", {})):
            batch = properties["sql.streaming.queryId"], int(
                properties["streaming.sql.batchId"]
            )
            batch_of_stage.update(dict.fromkeys(entry["Stage IDs"], batch))
        elif "Task Metrics" in entry:
            read[batch_of_stage[entry["Stage ID"]]] += entry["Task Metrics"][
                "Input Metrics"
            ]["Records Read"]
    return read


@pytest.mark.parametrize("batches", [9, pytest.param(40, marks=pytest.mark.slow)])
def test_the_last_batch_of_a_crowded_id_reads_about_as_much_as_the_fifth(
    spark, tmp_path, batches
):
    daily = write_batches(tmp_path / "daily", batches, apart=DAY)
    repeating = write_batches(tmp_path / "repeating", batches, apart=0)
    success, breaches, lag = (
        job(spark, f"{tmp_path}/{job.__name__}")
        for job in (LiveSuccess, LiveBreaches, LiveLag)
    )
    # Each allocation changes the lags of all the id's hours, so that table's cost does follow its busy seconds.
    feeds = {success: daily, breaches: daily, lag: repeating}

    def follow(job, feed):
        query = job.start(stream_log(spark, feed, files_per_batch=1))
        query.awaitTermination()
        return query.id

    with configured(spark, SMALL_DATA_CONF), recorded_events(
        spark, tmp_path / "log", "JobStart", "TaskEnd"
    ) as log:
        queries = run_concurrently(
            spark, (partial(follow, *entry) for entry in feeds.items())
        )
    read = count_rows_read(log)
    for query in queries:
        fifth = read[query, 4]
        last = read[query, batches - 1]
        assert 4 * LINES < last <= 1.25 * fifth

    lines = LINES * batches
    buckets = [
        (at(batch * DAY), LINES * lines + 1, LINES**2) for batch in range(batches)
    ]
    assert (
        rows(
            success.read(),
            "bucket_start",
            "orders_created",
            "orders_allocated_within_10_min",
        )
        == buckets
    )
    assert rows(breaches.read(), "order_id") == [
        (f"open {batch:02}",) for batch in range(batches - 1)
    ]
    assert rows(lag.read(), "allocated_orders", "avg_lag_minutes") == [
        (lines**2, LINES / 60)
    ]


def test_a_batch_of_breaches_reads_back_only_what_it_journals_and_judges(
    spark, tmp_path
):
    feed = str(tmp_path / "feed")
    job = LiveBreaches(spark, str(tmp_path / "job"))
    kinds = ("ORDER_CREATED", "ALLOCATED", "STOCK_UPDATE")
    for batch in range(2):
        events = [
            event(kind, batch * DAY, order_id=f"{batch} {n}")
            for n in range(LINES)
            for kind in kinds
        ]
        events.append(event("ORDER_CREATED", batch * DAY, order_id=f"open {batch}"))
        make_event_log(spark, events, first_seq=batch * len(events)).coalesce(
            1
        ).write.mode("append").parquet(feed)
        with recorded_events(spark, tmp_path / f"log{batch}", "TaskEnd") as tasks:
            job.catch_up(stream_log(spark, feed))
        # The feed goes both into the state and past it. The rest are the clock and the open orders.
        fed, remembered = len(events), 2 * LINES + 1
        assert (
            sum(get_task_metrics(tasks, "Input Metrics", "Records Read"))
            < 2 * fed + 2 * remembered + 10
        )
    assert rows(job.read(), "order_id") == [("open 0",)]


def test_publishing_all_metrics_joins_the_orders_once(spark, data_root, tmp_path):
    events = load_events(
        spark, "table", f"{data_root}/sf0.001/inventory_events.parquet"
    )
    with recorded_events(spark, tmp_path / "log", "SQLExecutionStart") as log:
        publish_metrics(events, str(tmp_path / "metrics"))
    plans = [entry["physicalPlanDescription"] for entry in log]
    assert sum(plan.count("Left keys") for plan in plans) == 1


def test_publishing_scans_the_events_for_the_findings_and_the_two_sides_of_the_join(
    spark, data_root, tmp_path
):
    events = load_events(
        spark, "table", f"{data_root}/sf0.001/inventory_events.parquet"
    )
    with recorded_events(spark, tmp_path / "log", "SQLExecutionStart") as log:
        publish_metrics(events, str(tmp_path / "metrics"))
    assert (
        sum(
            entry["physicalPlanDescription"].count("inventory_events.parquet")
            for entry in log
        )
        == 3
    )


def test_reading_the_published_tables_back_runs_no_job_to_infer_a_schema(
    spark, data_root, tmp_path
):
    with recorded_events(spark, tmp_path / "log", "JobStart") as jobs:
        batch_metrics_publish(spark, f"{data_root}/sf0.001")
    assert jobs and all("spark.sql.execution.id" in job["Properties"] for job in jobs)


def test_publishing_counts_the_pairs_of_a_crowded_id_without_storing_them(
    spark, tmp_path
):
    pair = [
        event("ORDER_CREATED", 0, order_id="crowded"),
        event("ALLOCATED", 60, order_id="crowded"),
    ]
    output = str(tmp_path / "metrics")
    with recorded_events(spark, tmp_path / "log", "TaskEnd") as tasks:
        publish_metrics(make_event_log(spark, pair * 2_000), output)
    assert rows(
        read_metric(spark, output, "allocation-success"),
        "orders_allocated_within_10_min",
    ) == [(2_000**2,)]
    assert sum(get_task_metrics(tasks, "Output Metrics", "Records Written")) < 5_000
