"""Queries that run the archiving jobs on the stored topic or event log and read back their output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from stocktide.functions.aggregates import event_count
from stocktide.functions.columns import or_zero
from stocktide.jobs.compaction import compact_archive
from stocktide.operators.events import with_event_time
from stocktide.plans.period import FIRST_START_TIME, RESTART_TIME
from stocktide.sources.archive import PARTITION_COLUMNS, append_to_archive, read_archive
from stocktide.sources.playback import (
    split_log_by_sequence,
    scratch_topic,
    split_messages_by_time,
    open_stored_topic,
)
from stocktide.streaming.archiving import DailyMetrics, archive_topic
from stocktide.workspace import create_scratch_dir, scratch_scope

_LOADS_BEFORE_COMPACTION = 5


def _create_archive_dirs(spark: SparkSession) -> tuple[str, str]:
    return create_scratch_dir(spark, "archive"), create_scratch_dir(spark, "checkpoint")


def _summarize_partitions(archive: DataFrame, *others: Column) -> DataFrame:
    return archive.groupBy(*PARTITION_COLUMNS).agg(
        event_count(),
        or_zero(F.sum("qty")).alias("qty_total"),
        F.max("event_time").alias("last_event_time"),
        *others
    )


def stream_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic into the raw archive."""
    output_dir, checkpoint_dir = _create_archive_dirs(spark)
    archive_topic(
        spark,
        open_stored_topic(data_dir),
        output_dir,
        checkpoint_dir,
        from_latest=False,
    ).awaitTermination()
    return read_archive(spark, output_dir)


def stream_archive_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic in three runs sharing a checkpoint, the last with no new data, and return partition totals."""
    output_dir, checkpoint_dir = _create_archive_dirs(spark)
    with scratch_topic(spark) as topic:
        for batch in split_messages_by_time(spark, data_dir, RESTART_TIME):
            topic.append(batch)
            archive_topic(
                spark, topic, output_dir, checkpoint_dir, from_latest=False
            ).awaitTermination()
        archive_topic(
            spark, topic, output_dir, checkpoint_dir, from_latest=False
        ).awaitTermination()
    return _summarize_partitions(read_archive(spark, output_dir))


def stream_archive_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive from the latest offsets and return event counts per partition.

    The stream skips the initial backlog, stops, and resumes from its checkpoint after more messages arrive.
    """
    output_dir, checkpoint_dir = _create_archive_dirs(spark)
    backlog, live_batch, downtime_batch = split_messages_by_time(
        spark, data_dir, FIRST_START_TIME, RESTART_TIME
    )
    with scratch_topic(spark) as topic:
        topic.append(backlog)
        query = archive_topic(
            spark, topic, output_dir, checkpoint_dir, every="100 milliseconds"
        )
        try:
            topic.append(live_batch)
            query.processAllAvailable()
        finally:
            query.stop()
        topic.append(downtime_batch)
        archive_topic(spark, topic, output_dir, checkpoint_dir).awaitTermination()
    return (
        read_archive(spark, output_dir).groupBy(*PARTITION_COLUMNS).agg(event_count())
    )


def archive_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic in two batches, refreshing daily metrics per fulfillment center after each batch."""
    output_dir, checkpoint_dir = _create_archive_dirs(spark)
    daily_metrics = DailyMetrics(spark, create_scratch_dir(spark, "daily"), output_dir)
    with scratch_topic(spark) as topic:
        for batch in split_messages_by_time(spark, data_dir, RESTART_TIME):
            topic.append(batch)
            archive_topic(
                spark, topic, output_dir, checkpoint_dir, from_latest=False
            ).awaitTermination()
            daily_metrics.refresh()
    return daily_metrics.read()


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the event log in five batches, compact it, and return totals and file counts per partition."""
    compacted_dir = create_scratch_dir(spark, "archive")
    with scratch_scope():
        staging_dir = create_scratch_dir(spark, "archive")
        for batch in split_log_by_sequence(spark, data_dir, _LOADS_BEFORE_COMPACTION):
            append_to_archive(with_event_time(batch), staging_dir)
        compact_archive(spark, staging_dir, compacted_dir)
    archive = read_archive(spark, compacted_dir).withColumn(
        "file", col("_metadata.file_path")
    )
    return _summarize_partitions(archive, count_distinct("file").alias("file_count"))
