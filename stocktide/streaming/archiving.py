"""Streaming jobs that append events to Parquet archives and maintain daily metrics from the raw archive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, floor, lit, sha2, unhex
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stocktide.files import SharedPath
from stocktide.functions import aggregates, kernels
from stocktide.functions.json_text import json_object
from stocktide.functions.times import utc_date
from stocktide.operators.messages import decode_messages
from stocktide.schema import ARCHIVE_SCHEMA, EVENT_FIELDS, LATENESS_SECONDS
from stocktide.sources.archive import (
    PARTITION_COLUMNS,
    archive_path,
    read_archive,
    stream_archive,
)
from stocktide.sources.topic import KafkaTopic, Topic
from stocktide.streaming.job import MicroBatchJob, StreamingJob, start_query


def archive_topic(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    from_latest: bool = True,
    every: str | None = None,
) -> StreamingQuery:
    """Append every message in ``topic`` to the raw archive under ``output``, exactly once.

    With ``from_latest``, the first run skips existing messages; restarts always resume from the
    checkpoint. The watermark is only reported in query progress. No stateful operator follows it, so late
    events are still archived.
    """

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        events = decode_messages(messages).withWatermark(
            "event_time", f"{LATENESS_SECONDS} seconds"
        )
        return (
            events.writeStream.format("parquet")
            .partitionBy(*PARTITION_COLUMNS)
            .option("path", archive_path(output))
        )

    if isinstance(topic, KafkaTopic):
        return start_query(
            build_writer(topic.stream(spark, from_latest)), checkpoint, every
        )

    # A file source cannot seek to the end. Run once, discarding all rows, to checkpoint existing files as processed.
    start_marker = SharedPath(spark, f"{checkpoint}/started")
    if from_latest and not start_marker.exists():
        start_query(
            build_writer(topic.stream(spark).where(lit(False))), checkpoint
        ).awaitTermination()
    start_marker.touch()
    return start_query(build_writer(topic.stream(spark)), checkpoint, every)


class DeduplicatedArchive(StreamingJob):
    """Archives a topic's events by date, dropping duplicates no matter how late they arrive.

    The state holds one SHA-256 digest per event. Each task deduplicates before the shuffle to limit skew from
    heavily duplicated events. New events are then repartitioned by date and offset range (``offsets_per_file``),
    so a small batch writes one file per date while a large one is still written in parallel.
    """

    feed_columns = ("msg_offset",)
    offsets_per_file = 200_000

    def writer(self, events: DataFrame) -> DataStreamWriter:
        hashed = events.dropna(how="all", subset=list(EVENT_FIELDS)).select(
            *ARCHIVE_SCHEMA.names,
            unhex(sha2(json_object(EVENT_FIELDS), 256)).alias("digest"),
            floor(col("msg_offset") / self.offsets_per_file).alias("run"),
        )
        pre_deduped = hashed.mapInArrow(
            partial(kernels.first_of_each, "digest"), hashed.schema
        )
        deduped = (
            pre_deduped.dropDuplicates(["digest"])
            .drop("digest")
            .repartition("event_date", "run")
            .drop("run")
        )
        partitioned_writer = deduped.writeStream.format("parquet").partitionBy(
            "event_date"
        )
        return partitioned_writer.option("path", archive_path(self.folder))

    def read(self) -> DataFrame:
        return read_archive(self.spark, self.folder)


def daily_metrics(events: DataFrame) -> DataFrame:
    """Count events, stock-outs, backordered units and accuracy issues per date and fulfillment center."""
    return (
        events.where(col("event_date").isNotNull())
        .groupBy("event_date", "fc_id")
        .agg(
            aggregates.event_count(),
            aggregates.stock_out_count(),
            aggregates.backordered_qty(),
            aggregates.negative_inventory_count(),
            aggregates.mismatch_count(),
        )
    )


class DailyMetrics(MicroBatchJob):
    """Maintains a date-partitioned ``daily_metrics`` table from a raw archive.

    The checkpoint tracks which archive files have been processed. Only dates with new files are
    recomputed, and only their partitions are overwritten.
    """

    def __init__(self, spark: SparkSession, folder: str, archive_root: str):
        super().__init__(spark, folder)
        self.archive_root = archive_root
        self.path = f"{folder}/daily_metrics"

    def refresh(self) -> None:
        """Bring the table up to date with the archive."""
        self.catch_up(stream_archive(self.spark, self.archive_root))

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.select(utc_date("event_time").alias("event_date"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        dates = batch.agg(collect_set("event_date")).first()[0]
        events = read_archive(self.spark, self.archive_root).where(
            col("event_date").isin(dates)
        )
        writer = (
            daily_metrics(events)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.partitionBy("event_date").parquet(self.path)

    def read(self) -> DataFrame:
        schema = daily_metrics(self.spark.createDataFrame([], ARCHIVE_SCHEMA)).schema
        if not SharedPath(self.spark, self.path).exists():
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path).select(*schema.names)
