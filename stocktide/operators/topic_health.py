"""Delivery completeness and latency metrics for the event topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sha2,
    shiftright,
    struct,
    unhex,
    when,
)

from stocktide.functions.aggregates import sum_columns
from stocktide.functions.columns import or_zero
from stocktide.functions.times import plus_seconds, seconds_between
from stocktide.operators.events import timed
from stocktide.operators.messages import MESSAGE_POSITION, decode_messages
from stocktide.operators.timeline import Timeline, preceding_max
from stocktide.schema import LATENESS_SECONDS
from stocktide.workspace import materialize

_WORD_BITS = 6


def arrival_lateness(
    messages: DataFrame, threshold_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Summarize publish delay per fulfillment center and count the events a watermark would have dropped.

    Events without an event time are excluded. An event counts toward ``behind_count`` if its partition
    had already delivered an event more than ``threshold_seconds`` newer.
    """
    events = timed(
        decode_messages(
            messages, keep=(*MESSAGE_POSITION, "msg_time"), fields=("event_ts", "fc_id")
        )
    )
    delay = seconds_between("event_time", "msg_time").alias("delay")
    delays_df = events.select(*MESSAGE_POSITION, "fc_id", "event_time", delay)
    return (
        Timeline.of(materialize(delays_df, "delays"), ["msg_partition"], ["msg_offset"])
        .scan(newest=preceding_max("event_time"))
        .rows.groupBy("fc_id")
        .agg(
            count("*").alias("message_count"),
            count_if(col("delay") > threshold_seconds).alias("late_count"),
            count_if(col("delay") < 0).alias("early_count"),
            F.max("delay").alias("max_delay_seconds"),
            count_if(
                plus_seconds("event_time", threshold_seconds) < col("newest")
            ).alias("behind_count"),
        )
    )


def _compute_offset_coverage(messages: DataFrame) -> DataFrame:
    """Compute message counts, the offset range and offset gaps per partition without sorting.

    Offsets are packed into 64-bit bitmaps before the shuffle: one for the offsets present and one for
    their successors (offset + 1). An offset set only in the first bitmap starts a contiguous run.
    """
    exploded_df = messages.withColumn("ahead", explode(lit([0, 1])))
    is_original = col("ahead") == 0
    offset = col("msg_offset") + col("ahead")
    bitmask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(offset, lit(2**_WORD_BITS)).cast("int")
    )
    bitmaps_df = exploded_df.groupBy(
        "msg_partition", shiftright(offset, _WORD_BITS)
    ).agg(
        bit_or(when(is_original, bitmask).otherwise(0)).alias("present"),
        bit_or(when(is_original, 0).otherwise(bitmask)).alias("succeeding"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count_if(is_original & col("msg_key").isNull()).alias("null_keys"),
        count_if(is_original & col("msg_value").isNull()).alias("null_values"),
    )
    run_start_count = bit_count(col("present").bitwiseAND(bitwise_not("succeeding")))
    return bitmaps_df.groupBy("msg_partition").agg(
        F.sum(bit_count("present")).alias("message_count"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        (F.sum(run_start_count) - 1).alias("gap_count"),
        *sum_columns("null_keys", "null_values"),
    )


def audit_delivery(messages: DataFrame) -> DataFrame:
    """Count messages, offset gaps, null keys, null values and duplicate payloads per partition.

    Payloads are compared by SHA-256 digest to avoid shuffling them.
    """
    first_seen_counts = (
        messages.where(col("msg_value").isNotNull())
        .groupBy(unhex(sha2("msg_value", 256)))
        .agg(F.min(struct("msg_time", "msg_partition")).alias("first"))
        .groupBy(col("first.msg_partition").alias("msg_partition"))
        .agg(count("*").alias("originals"))
    )
    duplicate_count = col("message_count") - col("null_values") - or_zero("originals")
    audit_df = _compute_offset_coverage(messages).join(
        first_seen_counts, "msg_partition", "left"
    )
    return audit_df.withColumn("resent_count", duplicate_count).drop("originals")
