"""Parse raw text and typed rows into events with a timestamp and date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stocktide.functions.columns import pushdown_barrier
from stocktide.functions.json_text import parse_json, parsed_object
from stocktide.functions.stock import is_type
from stocktide.functions.times import parse_time, utc_date
from stocktide.schema import EVENT_FIELDS, SNAPSHOT_FIELDS, STOCK_UPDATE, build_schema


def with_event_time(raw_events: DataFrame) -> DataFrame:
    """Add ``event_time`` and its UTC ``event_date``, both null where ``event_ts`` cannot be parsed."""
    return raw_events.withColumn("event_time", parse_time("event_ts")).withColumn(
        "event_date", utc_date("event_time")
    )


def with_parse_barrier(events: DataFrame) -> DataFrame:
    """Block predicate pushdown on ``event_time`` so that filters do not each re-parse the timestamp."""
    return events.withColumn("event_time", pushdown_barrier(col("event_time")))


def timed(events: DataFrame) -> DataFrame:
    """Return the events with a valid timestamp."""
    return with_parse_barrier(events).where(col("event_time").isNotNull())


def decode_events(
    df: DataFrame,
    json_col: Column | str,
    passthrough_cols: tuple[str, ...] = (),
    fields: tuple[str, ...] = EVENT_FIELDS,
) -> DataFrame:
    """Decode one JSON event per row, with ``passthrough_cols`` first. Malformed JSON yields null event fields.

    Pass a subset of ``fields`` to skip decoding the rest; it must include ``event_ts``.
    """
    parsed = df.select(
        *passthrough_cols, parse_json(json_col, build_schema(fields)).alias("parsed")
    )
    events = parsed.select(*passthrough_cols, parsed_object("parsed").alias("event"))
    return with_event_time(events.select(*passthrough_cols, "event.*"))


def snapshots(events: DataFrame) -> DataFrame:
    """Select the eight snapshot columns from stock updates with a non-empty snapshot id."""
    has_snapshot_id = col("inventory_snapshot_id") != ""
    return events.where(is_type(STOCK_UPDATE) & has_snapshot_id).select(
        *SNAPSHOT_FIELDS
    )
