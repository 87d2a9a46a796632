"""Tests for live tables: late events, restarts, and micro-batch replay after a crash."""

import json
import os
from collections import Counter
from datetime import UTC, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from stocktide.errors import InvalidArgumentError
from stocktide.parallel import run_concurrently
from stocktide.plans import live_sql
from stocktide.plans.live import stream_heavy_hitter_skus
from stocktide.sources.archive import append_to_archive, stream_archive
from stocktide.sources.jsonl import stream_jsonl
from stocktide.sources.playback import split_log_by_sequence, split_messages_by_time
from stocktide.sources.tables import read_table, stream_log
from stocktide.sources.text import write_lines
from stocktide.sources.topic import FolderTopic, stream_events
from stocktide.streaming.closed_buckets import ClosedSuccessBuckets
from stocktide.streaming.heavy_hitters import LiveHeavyHitters
from stocktide.streaming.live_tables import LIVE_TABLES
from stocktide.streaming.orders import LiveBreaches, LiveLag, LiveSuccess
from tests.support import (
    TopicProducer,
    assert_matches_sql,
    at,
    event,
    make_event_log,
    delete_last_commit,
    rows,
)

# These cutoffs fall within event bursts, so that an order's events are split across batches.
CUTOFF_TIMES = [
    datetime(2025, 2, 24, tzinfo=UTC),
    datetime(2025, 3, 7, tzinfo=UTC),
    datetime(2025, 3, 10, tzinfo=UTC),
]


def topic_feed(spark, data_dir, folder):
    topic = FolderTopic(folder)
    for batch_df in split_messages_by_time(spark, data_dir, *CUTOFF_TIMES):
        topic.append(batch_df)
        yield stream_events(spark, topic)


def log_feed(spark, data_dir, folder):
    for batch_df in split_log_by_sequence(spark, data_dir, parts=3):
        batch_df.write.mode("append").parquet(folder)
        yield stream_log(spark, folder)


def file_feed(spark, data_dir, folder):
    lines_df = read_table(spark, data_dir, "event_lines")
    for pattern in ("[7-9]", "^[^4-9]*$", "[4-6]"):
        write_lines(lines_df.where(lines_df.file_name.rlike(pattern)), folder)
        yield stream_jsonl(spark, folder)


STATEMENTS_BY_FEED = {
    topic_feed: {
        "stock-outs": live_sql.STREAM_STOCK_OUTS,
        "backorders": live_sql.STREAM_BACKORDERS,
        "inventory-accuracy": live_sql.STREAM_INVENTORY_ACCURACY,
        "positions": live_sql.STREAM_CURRENT_POSITIONS,
        "overview": live_sql.STREAM_SLIDING_OVERVIEW,
        "allocation-success": live_sql.STREAM_ALLOCATION_SUCCESS,
        "allocation-lag": live_sql.STREAM_ALLOCATION_LAG,
        "distinct-events": live_sql.STREAM_DEDUP_ARCHIVE,
    },
    log_feed: {
        "sla-breaches": live_sql.STREAM_SLA_BREACHES,
        "decisions": live_sql.STREAM_ALLOCATION_DECISIONS,
    },
    file_feed: {
        "stock-figures": live_sql.METRICS_INCREMENTAL_MERGE,
        "order-status": live_sql.ORDER_STATUS_UPSERT,
    },
}


@pytest.mark.parametrize("feed", STATEMENTS_BY_FEED)
def test_batch_replay_after_crash_is_idempotent(spark, messy_dir, tmp_path, feed):
    statements = STATEMENTS_BY_FEED[feed]

    def run_and_simulate_crash(name, stream_df):
        job = LIVE_TABLES[name](spark, str(tmp_path / name))
        # Low enough that the hot order ID exceeds the state limit in its second batch.
        job.most_in_state = 100
        job.catch_up(stream_df)
        delete_last_commit(tmp_path / name / "checkpoint")

    for stream_df in feed(spark, messy_dir, str(tmp_path / "feed")):
        run_concurrently(
            spark,
            (partial(run_and_simulate_crash, name, stream_df) for name in statements),
        )
    for name, statement in statements.items():
        assert_matches_sql(
            LIVE_TABLES[name](spark, str(tmp_path / name)).read(), messy_dir, statement
        )


def test_ingests_backfilled_file_and_skips_redelivered_file(spark, tmp_path):
    input_dir = tmp_path / "files"
    job = LIVE_TABLES["order-status"](spark, str(tmp_path / "job"))
    input_dir.mkdir()
    for name in ("recent", "backfilled", "recent"):
        (input_dir / name).write_text(json.dumps(event("ALLOCATED", 0, order_id=name)))
        if name == "backfilled":
            os.utime(input_dir / name, (10**9, 10**9))
        job.catch_up(stream_jsonl(spark, str(input_dir)))
    assert rows(job.read(), "order_id", "event_count") == [
        ("backfilled", 1),
        ("recent", 1),
    ]


def backdate_files(folder, keep=()):
    for path in set(folder.rglob("*.parquet")) - set(keep):
        os.utime(path, (10**9, 10**9))


@pytest.mark.parametrize("feed", ["topic", "log", "archive"])
def test_every_source_ingests_backfilled_files(spark, tmp_path, feed):
    input_dir = tmp_path / "feed"
    producer = TopicProducer(spark, input_dir)
    job = LIVE_TABLES["stock-outs"](spark, str(tmp_path / "job"))
    stock_out = event("STOCK_UPDATE", 0, available_qty=0)
    events_df = make_event_log(spark, [stock_out])
    write_batch, read_stream = {
        "topic": (
            partial(producer.send, stock_out),
            partial(stream_events, spark, producer.topic),
        ),
        "log": (
            partial(events_df.write.mode("append").parquet, str(input_dir)),
            partial(stream_log, spark, str(input_dir)),
        ),
        "archive": (
            partial(append_to_archive, events_df, str(input_dir)),
            partial(stream_archive, spark, str(input_dir)),
        ),
    }[feed]
    write_batch()
    job.catch_up(read_stream())
    recent_files = list(input_dir.rglob("*.parquet"))
    write_batch()
    backdate_files(input_dir, keep=recent_files)
    job.catch_up(read_stream())
    assert rows(job.read(), "stock_out_count") == [(2,)]


def test_decisions_job_fails_on_out_of_order_log_file(spark, tmp_path):
    log_dir = tmp_path / "log"
    job = LIVE_TABLES["decisions"](spark, str(tmp_path / "job"))
    make_event_log(spark, [order("first", 0)], first_seq=10).coalesce(1).write.parquet(
        str(log_dir)
    )
    backdate_files(log_dir)
    make_event_log(spark, [order("behind", 0)], first_seq=9).coalesce(1).write.mode(
        "append"
    ).parquet(str(log_dir))
    with pytest.raises(StreamingQueryException, match="steps back behind event_seq 10"):
        job.catch_up(stream_log(spark, str(log_dir), files_per_batch=1))
    assert rows(job.read(), "order_id") == [("first",)]


@pytest.fixture
def follow(spark, tmp_path):
    """Factory that sets up a job on a topic and returns a function to process one batch and read the job's table."""

    def set_up_job(job_factory, *columns, **overrides):
        producer = TopicProducer(spark, tmp_path / "topic")
        job = job_factory(spark, str(tmp_path / "job"))
        vars(job).update(overrides)

        def run_batch(*events):
            producer.send(*events)
            job.catch_up(stream_events(spark, producer.topic))
            return rows(job.read(), *columns)

        return run_batch

    return set_up_job


def order(order_id, seconds):
    return event("ORDER_CREATED", seconds, order_id=order_id, qty=1, atp_qty=1)


def allocation(order_id, seconds):
    return event("ALLOCATED", seconds, order_id=order_id)


def test_late_allocation_updates_written_bucket(follow):
    run_batch = follow(
        LiveSuccess, "bucket_start", "orders_created", "allocation_success_rate"
    )
    assert run_batch(order("a", 0), order("b", 1), order("c", 90_000)) == [
        (at(0), 2, 0.0),
        (at(90_000), 1, 0.0),
    ]
    assert run_batch(allocation("a", 60)) == [(at(0), 2, 50.0), (at(90_000), 1, 0.0)]


def test_uses_rocksdb_state_store_without_changing_session_conf(
    spark, follow, tmp_path
):
    follow(LIVE_TABLES["order-status"])(order("a", 0))
    assert list((tmp_path / "job/checkpoint/state").rglob("*.changelog"))
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_allocation_is_buffered_until_order_arrives(follow):
    run_batch = follow(LiveLag)
    assert run_batch(allocation("a", 90)) == []
    assert run_batch(order("a", 0)) == [("F1", at(0), 1, 1.5, 1.5)]


def test_alert_fires_as_event_time_advances_and_is_retracted_by_late_event(
    spark, follow, tmp_path
):
    run_batch = follow(LiveBreaches, "order_id", "late_allocated_time")
    assert run_batch(order("a", 0), order("b", 0), event("STOCK_UPDATE", 600)) == []
    assert run_batch(event("STOCK_UPDATE", 601)) == [("a", None), ("b", None)]
    assert run_batch(allocation("a", 600), allocation("b", 700)) == [("b", at(700))]
    job = LiveBreaches(spark, str(tmp_path / "job"))
    assert job.journal.read().count() == 4
    assert sorted(job.superseded()) == [
        f"{tmp_path}/job/{table}/0/0-full" for table in ("clock", "waiting")
    ]


def test_pending_orders_handle_null_timestamps_duplicates_and_missing_ids(
    follow, any_task_size
):
    run_batch = follow(LiveBreaches, "order_id", "created_time", "late_allocated_time")
    assert run_batch(order("untimed", None)) == []
    assert (
        run_batch(
            *(
                order(order_id, 100)
                for order_id in ("", "copied", "earlier", "served", None)
            ),
            allocation("", 99),
        )
        == []
    )
    assert run_batch(allocation("copied", None)) == []
    assert (
        run_batch(order("copied", 100), order("earlier", 50), allocation("served", 100))
        == []
    )
    assert run_batch(allocation(None, 701)) == [
        ("", at(100), None),
        ("copied", at(100), None),
        ("earlier", at(50), None),
    ]


def test_alert_event_time_clock_is_monotonic(follow):
    run_batch = follow(LiveBreaches, "order_id")
    assert run_batch(event(None, 601)) == []
    assert run_batch(order("a", 0), order("b", 1)) == [("a",)]


def test_hot_key_successes_are_counted_across_midnight(follow):
    run_batch = follow(
        LiveSuccess, "orders_created", "orders_allocated_within_10_min", most_in_state=2
    )
    midnight = 14 * 3600
    assert run_batch(order("a", midnight - 1), allocation("a", midnight - 1)) == [
        (1, 1)
    ]
    assert run_batch(
        order("a", midnight - 1), order("a", None), allocation("a", None)
    ) == [(4, 2)]
    assert run_batch(
        *[allocation("a", midnight + 599)] * 2, allocation("a", midnight + 600)
    ) == [(10, 6)]
    assert run_batch(order("a", midnight - 1)) == [(15, 9)]


def test_earlier_order_line_for_hot_key_matches_previously_unmatched_allocations(
    follow,
):
    run_batch = follow(
        LiveBreaches, "created_time", "late_allocated_time", most_in_state=2
    )
    allocations = (allocation("a", seconds) for seconds in (100, 2000, 6000, 7000))
    assert run_batch(*allocations, order("a", 5000)) == [(at(5000), at(6000))]
    assert run_batch(order("a", 1000)) == [(at(1000), at(2000))]
    assert run_batch(order("a", 0)) == []


def test_closed_bucket_is_written_once_and_ignores_late_events(spark, follow, tmp_path):
    run_batch = follow(
        ClosedSuccessBuckets,
        "bucket_start",
        "orders_created",
        "orders_allocated_within_10_min",
    )
    clock_skewed_order = order("x", 10**8)
    assert (
        run_batch(
            order("a", 0), order("b", 299), order("open", 1799), clock_skewed_order
        )
        == []
    )
    assert run_batch(allocation("b", 899), order("c", 5), order("closing", 1800)) == [
        (at(0), 3, 1)
    ]
    assert run_batch(allocation("a", 60), order("d", 7)) == [(at(0), 3, 1)]
    assert rows(
        ClosedSuccessBuckets(spark, str(tmp_path / "job")).quarantined(), "order_id"
    ) == [("x",)]


def test_closed_backlog_buckets_bypass_state_store_and_survive_crash(spark, tmp_path):
    producer = TopicProducer(spark, tmp_path / "topic")
    job = ClosedSuccessBuckets(spark, str(tmp_path / "job"))
    backlog = [
        make_event(str(i), i * 300)
        for i in range(200)
        for make_event in (order, allocation)
    ]
    producer.send(*backlog, order("from a wrong clock", 10**8))
    for _ in range(2):
        query = job.start(stream_events(spark, producer.topic, job.event_types))
        query.awaitTermination()
        assert (
            sum(
                state.numRowsUpdated
                for progress in query.recentProgress
                for state in progress.stateOperators
            )
            < 100
        )
        assert query.recentProgress[0].observedMetrics["quarantine"]["events"] == 1
        assert rows(job.pending.read(), "order_id") == sorted(
            [(str(i),) for i in range(194, 200)] * 2
        )
        closed_buckets = rows(
            job.read(),
            "bucket_start",
            "orders_created",
            "orders_allocated_within_10_min",
        )
        assert closed_buckets == [(at(i * 300), 1, 1) for i in range(194)]
        assert job.quarantined().count() == 1
        delete_last_commit(tmp_path / "job/checkpoint")


def test_small_deduplicated_batch_writes_one_file_per_date(follow, tmp_path):
    events = [order(str(i % 50), i % 2 * 86_400) for i in range(150)]
    assert len(follow(LIVE_TABLES["distinct-events"])(*events)) == 50
    assert len(list((tmp_path / "job/raw_events").rglob("*.parquet"))) == 2


def test_heavy_hitter_is_retained_across_batches_of_rare_skus(follow):
    run_batch = follow(LiveHeavyHitters, counters=9, share=0.2)
    for batch in range(3):
        skus = ["heavy"] * 10 + [f"rare {batch} {i // 2}" for i in range(30)] + [None]
        heavy_hitters = run_batch(
            *(event("ORDER_CREATED", None, sku_id=sku_id) for sku_id in skus)
        )
    ((sku_id, estimate, total),) = heavy_hitters
    assert (sku_id, total) == ("heavy", 120) and 30 - 12 <= estimate <= 30


def test_heavy_hitters_stay_within_error_bounds_on_sample_tables(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    order_lines_df = read_table(spark, data_dir, "inventory_events").where(
        "event_type = 'ORDER_CREATED' AND sku_id IS NOT NULL"
    )
    counts = Counter(sku_id for (sku_id,) in rows(order_lines_df, "sku_id"))
    heavy_hitters = rows(stream_heavy_hitter_skus(spark, data_dir))
    assert {
        sku_id for sku_id, count in counts.items() if count > 0.005 * counts.total()
    } <= {row[0] for row in heavy_hitters}
    for sku_id, estimate, total in heavy_hitters:
        assert total == counts.total()
        assert (
            counts[sku_id] >= 0.004 * total
            and abs(estimate - counts[sku_id]) <= total / 1000
        )


@pytest.mark.parametrize("name", ["decisions", "positions", "allocation-success"])
def test_job_rejects_source_without_required_ordering(spark, tmp_path, name):
    with pytest.raises(InvalidArgumentError):
        LIVE_TABLES[name](spark, str(tmp_path / "job")).start(
            stream_jsonl(spark, str(tmp_path))
        )
