"""Replay stored tables in their original form, as source files or as a sequence of batches."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stocktide.files import SharedPath
from stocktide.functions.times import timestamp_literal
from stocktide.settings import default_settings
from stocktide.sources.tables import read_table
from stocktide.sources.text import write_lines
from stocktide.sources.topic import FolderTopic
from stocktide.workspace import create_scratch_dir, scratch_scope


def restore_source_files(lines: DataFrame) -> str:
    """Recreate source files from stored lines and return their directory. Empty input produces one empty file."""
    spark = lines.sparkSession
    output_dir = create_scratch_dir(spark, "files")
    write_lines(lines, output_dir)
    if not any(
        name.startswith("file_name=") for name in SharedPath(spark, output_dir).names()
    ):
        SharedPath(spark, f"{output_dir}/empty.txt").touch()
    return output_dir


def open_stored_topic(data_dir: str) -> FolderTopic:
    """Open the stored messages as a topic without copying them."""
    # Use a glob because streaming file sources reject a path to a single file.
    return FolderTopic(f"{data_dir}/{{topic_messages.parquet}}")


@contextmanager
def scratch_topic(spark: SparkSession) -> Iterator[FolderTopic]:
    """Yield an empty topic that is deleted on exit, along with any scratch directories created in the block."""
    with scratch_scope():
        yield FolderTopic(create_scratch_dir(spark, "topic"))


def split_messages_by_time(
    spark: SparkSession, data_dir: str, *split_times: datetime
) -> Iterator[DataFrame]:
    """Split messages into consecutive batches by ``msg_time``, starting a new batch at each split time."""
    msg_time = col("msg_time")
    bounds = [timestamp_literal(split_time) for split_time in split_times]
    range_filters = [
        (msg_time >= start) & (msg_time < end) for start, end in pairwise(bounds)
    ]
    return _iter_batches(
        read_table(spark, data_dir, "topic_messages"),
        [msg_time < bounds[0], *range_filters, msg_time >= bounds[-1]],
    )


def split_log_by_sequence(
    spark: SparkSession, data_dir: str, parts: int
) -> Iterator[DataFrame]:
    """Split the event log into ``parts`` consecutive, equal-width ranges of ``event_seq``."""
    events = read_table(spark, data_dir, "inventory_events")
    min_seq, max_seq = (
        bound or 0
        for bound in events.agg(F.min("event_seq"), F.max("event_seq")).first()
    )
    bounds = [
        min_seq + (max_seq + 1 - min_seq) * index // parts for index in range(parts + 1)
    ]
    return _iter_batches(
        events,
        [col("event_seq").between(start, end - 1) for start, end in pairwise(bounds)],
    )


def _iter_batches(df: DataFrame, predicates: Sequence[Column]) -> Iterator[DataFrame]:
    """Yield one batch per predicate.

    Each batch covers a contiguous range of the input, so temporarily use more file splits to keep all cores busy.
    """
    min_partitions = len(predicates) * df.sparkSession.sparkContext.defaultParallelism
    with default_settings(
        df.sparkSession, {"spark.sql.files.minPartitionNum": str(min_partitions)}
    ):
        yield from map(df.where, predicates)
