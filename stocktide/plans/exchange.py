"""Ingestion and export of events and inventory snapshots as JSON Lines, CSV and topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, json_object_keys, size

from stocktide.jobs.intake import load_snapshot_lines
from stocktide.jobs.replay import replay_lines, replay_log
from stocktide.operators.events import snapshots
from stocktide.operators.messages import (
    MESSAGE_POSITION,
    cast_messages_to_string,
    decode_messages,
    encode_events,
)
from stocktide.schema import EVENT_FIELDS, SNAPSHOT_FIELDS
from stocktide.sources.jsonl import decode_lines, read_jsonl, write_jsonl
from stocktide.sources.playback import restore_source_files
from stocktide.sources.snapshot_csv import read_snapshot_csv, write_snapshot_csv
from stocktide.sources.tables import read_events, read_table
from stocktide.sources.text import read_lines
from stocktide.sources.topic import FolderTopic
from stocktide.workspace import create_scratch_dir

_TRIAL_EVENTS = 2000


def _read_published_messages(
    spark: SparkSession, topic: FolderTopic, source_id: str
) -> DataFrame:
    """Read the messages from a topic's first replay, where offsets equal the source row IDs."""
    return cast_messages_to_string(
        topic.read(spark).select(
            col("msg_offset").alias(source_id), "msg_key", "msg_value"
        )
    )


def event_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event log with the parsed event time and UTC date alongside the raw timestamp string."""
    return read_events(spark, data_dir)


def jsonl_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read events from the raw JSON Lines files, adding event time and date columns."""
    return read_jsonl(
        spark, restore_source_files(read_table(spark, data_dir, "event_lines"))
    )


def event_jsonl_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the event log as JSON Lines and read it back with the number of JSON keys per record."""
    output_dir = create_scratch_dir(spark, "export")
    write_jsonl(read_events(spark, data_dir), output_dir)
    member_count = size(json_object_keys("line_text")).alias("member_count")
    return decode_lines(read_lines(spark, output_dir), keep=("line_text",)).select(
        *EVENT_FIELDS, member_count
    )


def snapshot_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract inventory snapshot records from stock updates that have a snapshot ID."""
    return snapshots(read_events(spark, data_dir))


def snapshot_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the event log's snapshots as CSV and read the records back."""
    output_dir = create_scratch_dir(spark, "export")
    write_snapshot_csv(snapshot_extract(spark, data_dir), output_dir)
    return read_snapshot_csv(spark, output_dir)


def snapshot_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw CSV snapshots, quarantine malformed lines, and return the typed records."""
    lines = read_lines(
        spark, restore_source_files(read_table(spark, data_dir, "snapshot_lines"))
    )
    return load_snapshot_lines(
        lines, create_scratch_dir(spark, "counts")
    ).loaded.select(*SNAPSHOT_FIELDS)


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each stored message into an event, keeping its partition and offset."""
    return decode_messages(
        read_table(spark, data_dir, "topic_messages"), keep=MESSAGE_POSITION
    )


def message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode events as messages keyed by order ID, so that one consumer receives all events for an order."""
    return cast_messages_to_string(
        encode_events(read_events(spark, data_dir), keep=("event_seq",))
    )


def message_encode_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode events as messages keyed by SKU, so that one consumer receives all events for a product."""
    return cast_messages_to_string(
        encode_events(read_events(spark, data_dir), "sku_id", keep=("event_seq",))
    )


def event_replay_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw event lines into a topic and return the messages with their source line IDs."""
    topic = FolderTopic(create_scratch_dir(spark, "topic"))
    replay_lines(read_table(spark, data_dir, "event_lines"), topic)
    return _read_published_messages(spark, topic, "line_id")


def first_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the first 2,000 events in the log as a trial run and return the published messages."""
    topic = FolderTopic(create_scratch_dir(spark, "topic"))
    replay_log(
        read_table(spark, data_dir, "inventory_events"), topic, max_events=_TRIAL_EVENTS
    )
    return _read_published_messages(spark, topic, "event_seq")
