"""Streaming queries that replay the stored topic, log or files and return their table after the last micro-batch.

The topic and the log are replayed in two chunks, with a job restart between them.
"""

from pyspark.sql import DataFrame, SparkSession

from stocktide.plans.period import RESTART_TIME
from stocktide.sources.jsonl import stream_jsonl
from stocktide.sources.playback import (
    restore_source_files,
    split_log_by_sequence,
    scratch_topic,
    split_messages_by_time,
)
from stocktide.sources.tables import read_table, stream_log
from stocktide.sources.text import read_lines
from stocktide.sources.topic import stream_events
from stocktide.streaming import aggregates, orders
from stocktide.streaming.archiving import DeduplicatedArchive
from stocktide.streaming.closed_buckets import ClosedSuccessBuckets
from stocktide.streaming.decisions import LiveDecisions
from stocktide.streaming.heavy_hitters import LiveHeavyHitters
from stocktide.streaming.job import StreamingJob
from stocktide.workspace import create_scratch_dir, scratch_scope


def _run_from_topic(
    spark: SparkSession, data_dir: str, kind: type[StreamingJob]
) -> DataFrame:
    job = kind(spark, create_scratch_dir(spark, "live"))
    with scratch_topic(spark) as topic:
        events = stream_events(spark, topic, job.event_types)
        for chunk in split_messages_by_time(spark, data_dir, RESTART_TIME):
            topic.append(chunk)
            job.catch_up(events)
    return job.read()


def _run_from_log(
    spark: SparkSession, data_dir: str, kind: type[StreamingJob]
) -> DataFrame:
    job = kind(spark, create_scratch_dir(spark, "live"))
    with scratch_scope():
        input_dir = create_scratch_dir(spark, "log")
        events = stream_log(spark, input_dir)
        for chunk in split_log_by_sequence(spark, data_dir, parts=2):
            chunk.write.mode("append").parquet(input_dir)
            job.catch_up(events)
    return job.read()


def _run_from_files(
    spark: SparkSession, data_dir: str, kind: type[StreamingJob]
) -> DataFrame:
    """Run the job with just under half the event files per micro-batch, giving three or more micro-batches."""
    job = kind(spark, create_scratch_dir(spark, "live"))
    with scratch_scope():
        input_dir = restore_source_files(read_table(spark, data_dir, "event_lines"))
        file_count = len(read_lines(spark, input_dir).inputFiles())
        job.catch_up(
            stream_jsonl(
                spark, input_dir, files_per_batch=max((file_count - 1) // 2, 1)
            )
        )
    return job.read()


def stream_stock_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stock-out metric incrementally from the topic."""
    return _run_from_topic(spark, data_dir, aggregates.LiveStockOuts)


def stream_backorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backorder metric incrementally from the topic, with an exact distinct order count."""
    return _run_from_topic(spark, data_dir, aggregates.LiveBackorders)


def stream_inventory_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative inventory and quantity mismatches incrementally from the topic."""
    return _run_from_topic(spark, data_dir, aggregates.LiveAccuracy)


def stream_current_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest stock levels per position from the topic."""
    return _run_from_topic(spark, data_dir, aggregates.LivePositions)


def stream_sliding_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate topic events per center over 15-minute windows that slide every five minutes."""
    return _run_from_topic(spark, data_dir, aggregates.LiveOverview)


def stream_allocation_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute allocation success from the topic, updating buckets when late events arrive."""
    return _run_from_topic(spark, data_dir, orders.LiveSuccess)


def stream_closed_success_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each five-minute allocation success bucket once, after 15 minutes of allowed lateness."""
    return _run_from_topic(spark, data_dir, ClosedSuccessBuckets)


def stream_allocation_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly mean and p95 allocation lag per center incrementally from the topic."""
    return _run_from_topic(spark, data_dir, orders.LiveLag)


def stream_dedup_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and archive the topic's events."""
    return _run_from_topic(spark, data_dir, DeduplicatedArchive)


def stream_sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log and return the active alerts for orders not allocated within ten minutes."""
    return _run_from_log(spark, data_dir, orders.LiveBreaches)


def stream_allocation_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate or backorder each order in the event log as it arrives."""
    return _run_from_log(spark, data_dir, LiveDecisions)


def stream_heavy_hitter_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track SKUs with more than 0.5% of all order lines, using bounded memory."""
    return _run_from_log(spark, data_dir, LiveHeavyHitters)


def metrics_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stock-out, backorder and accuracy metrics from micro-batches of event files."""
    return _run_from_files(spark, data_dir, aggregates.LiveStockMetrics)


def order_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each order's current status from micro-batches of event files."""
    return _run_from_files(spark, data_dir, aggregates.LiveOrderStatus)
