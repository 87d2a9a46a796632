"""Read Parquet tables from a data directory using explicit schemas to avoid schema inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from stocktide.operators.events import with_event_time
from stocktide.schema import EVENT_SCHEMA, SNAPSHOT_SCHEMA
from stocktide.sources.file_stream import create_file_stream_reader

LINE_SCHEMA = "line_id bigint, file_name string, line_text string"
MESSAGE_SCHEMA = "msg_partition bigint, msg_offset bigint, msg_time timestamp, msg_key binary, msg_value binary"

TABLE_SCHEMAS = {
    "inventory_events": StructType(
        [StructField("event_seq", LongType()), *EVENT_SCHEMA]
    ),
    "inventory_snapshots": SNAPSHOT_SCHEMA,
    "event_lines": LINE_SCHEMA,
    "snapshot_lines": LINE_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    "fulfillment_centers": "fc_id string, region string",
    "dashboard_views": (
        "view_id bigint, as_of timestamp, lookback_minutes int, fc_id string, region string, sku_search string"
    ),
}


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet file or directory using the schema declared for ``table_name``."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<table_name>.parquet``."""
    return read_with_schema(spark, f"{data_dir}/{table_name}.parquet", table_name)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read an event log, adding ``event_time`` and ``event_date``."""
    return with_event_time(read_with_schema(spark, path, "inventory_events"))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log in ``data_dir``."""
    return read_log(spark, f"{data_dir}/inventory_events.parquet")


def stream_log(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream event log files from a directory, adding ``event_time`` and ``event_date``."""
    return with_event_time(
        create_file_stream_reader(spark, files_per_batch)
        .schema(TABLE_SCHEMAS["inventory_events"])
        .parquet(path)
    )
