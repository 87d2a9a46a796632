"""Raw event archive, stored as Parquet under ``<root>/raw_events`` and partitioned by date and event type."""

from pyspark.sql import DataFrame, SparkSession

from stocktide.schema import ARCHIVE_SCHEMA
from stocktide.settings import default_settings
from stocktide.sources.file_stream import create_file_stream_reader

PARTITION_COLUMNS = ("event_date", "event_type")

# AQE sizes partitions by compressed bytes, but sorting events takes several times as much memory.
_SMALL_PARTITION_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


def archive_path(root: str) -> str:
    """Return the archive directory under ``root``."""
    return f"{root}/raw_events"


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read the archive as a batch DataFrame, ignoring files from uncommitted micro-batches.

    Partition paths do not distinguish empty strings from nulls, so an empty ``event_type`` is read as null.
    """
    return (
        spark.read.schema(ARCHIVE_SCHEMA)
        .parquet(archive_path(root))
        .select(*ARCHIVE_SCHEMA.names)
    )


def stream_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read the archive as a stream, picking up files as they are added."""
    return (
        create_file_stream_reader(spark)
        .schema(ARCHIVE_SCHEMA)
        .parquet(archive_path(root))
    )


def append_to_archive(events: DataFrame, root: str) -> None:
    """Append a batch of events. If a streaming sink writes to the archive, readers see only that sink's files.

    With late-arriving events, every task holds rows for nearly every partition. Rebalancing avoids writing
    many small files while still splitting large partitions across tasks.
    """
    rebalanced = events.select(*ARCHIVE_SCHEMA.names).hint(
        "rebalance", *PARTITION_COLUMNS
    )
    with default_settings(events.sparkSession, _SMALL_PARTITION_SETTINGS):
        rebalanced.write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(
            archive_path(root)
        )
