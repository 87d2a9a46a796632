"""Encode and decode events as topic messages: an optional UTF-8 ``msg_key`` and a JSON ``msg_value``, both binary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from stocktide.errors import InvalidArgumentError
from stocktide.functions.json_text import (
    is_blank,
    json_object,
    parse_json,
    parsed_object,
    strip_json_whitespace,
)
from stocktide.operators.events import decode_events
from stocktide.schema import EVENT_FIELDS

DEFAULT_KEY_FIELD = "order_id"
MESSAGE_POSITION = ("msg_partition", "msg_offset")


def _message_columns(key: Column, value: Column) -> list[Column]:
    key_str = key.cast("string")
    return [
        when(key_str != "", key_str).cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
    ]


def decode_messages(
    messages: DataFrame,
    keep: tuple[str, ...] = (),
    fields: tuple[str, ...] = EVENT_FIELDS,
) -> DataFrame:
    """Decode each message into an event, with the ``keep`` columns first. Supports streaming DataFrames."""
    return decode_events(messages, col("msg_value").cast("string"), keep, fields)


def encode_events(
    events: DataFrame, key_field: str = DEFAULT_KEY_FIELD, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Encode each event as a message with all twelve fields. An unknown, null or empty key field gives a null key."""
    key = col(key_field) if key_field in EVENT_FIELDS else lit(None)
    return events.select(*keep, *_message_columns(key, json_object(EVENT_FIELDS)))


def encode_lines(lines: DataFrame, key_field: str = DEFAULT_KEY_FIELD) -> DataFrame:
    """Add message columns for each non-blank ``line_text``; the value is null if the line is not a JSON object.

    No schema is enforced. The value is the line itself, so unknown fields and mistyped values are preserved.
    """
    trimmed = lines.where(~is_blank("line_text")).withColumn(
        "text", strip_json_whitespace("line_text")
    )
    parsed = trimmed.withColumn(
        "parsed", parse_json("text", StructType().add(key_field, "string"))
    )
    record = parsed_object("parsed")
    return parsed.select(
        *lines.columns,
        *_message_columns(record[key_field], when(record.isNotNull(), col("text"))),
    )


def is_in_first_n(df: DataFrame, sort_col: str, limit: int) -> Column:
    """Return a predicate for the first ``limit`` rows of ``df`` by the unique ``sort_col``; 0 means no limit.

    Only ``sort_col`` is sorted. The predicate can then be pushed down to the scan, so full rows are not shuffled.
    """
    if limit < 0:
        raise InvalidArgumentError(f"The cap must not be negative, but is {limit}.")
    if limit:
        count, cutoff = (
            df.select(sort_col)
            .orderBy(sort_col)
            .limit(limit)
            .agg(F.count("*"), F.max(sort_col))
            .first()
        )
        if count == limit:
            return col(sort_col) <= cutoff
    return lit(True)


def cast_messages_to_string(messages: DataFrame) -> DataFrame:
    """Cast message keys and values to strings."""
    return messages.withColumns(
        {name: col(name).cast("string") for name in ("msg_key", "msg_value")}
    )
