"""Data quality checks for events and message delivery."""

from pyspark.sql import DataFrame, SparkSession

from stocktide.jobs.intake import load_event_lines
from stocktide.operators import quality, topic_health
from stocktide.sources.tables import read_events, read_table
from stocktide.workspace import create_scratch_dir


def region_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each event's region in the centers table and report whether it was confirmed or corrected."""
    centers = read_table(spark, data_dir, "fulfillment_centers")
    events = quality.with_region(read_events(spark, data_dir), centers, strict=False)
    return events.select("event_seq", "fc_id", "region", "status")


def event_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid event lines, quarantine invalid ones and return each line's validation status."""
    lines, centers = (
        read_table(spark, data_dir, name)
        for name in ("event_lines", "fulfillment_centers")
    )
    load_result = load_event_lines(lines, centers, create_scratch_dir(spark, "intake"))
    report_columns = ("line_id", "file_name", "status")
    return load_result.loaded.select(*report_columns).union(
        load_result.quarantined.select(*report_columns)
    )


def event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by resends and replays from the event log."""
    return quality.deduplicate(read_events(spark, data_dir))


def order_event_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with inconsistent events, which distort the allocation success and lag metrics."""
    return quality.find_order_anomalies(read_events(spark, data_dir))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure topic arrival delay per center and count the events a 15-minute watermark would drop."""
    return topic_health.arrival_lateness(read_table(spark, data_dir, "topic_messages"))


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offset gaps, duplicate messages and null keys or values per topic partition."""
    return topic_health.audit_delivery(read_table(spark, data_dir, "topic_messages"))
