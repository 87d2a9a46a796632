"""Backlog, recovery and reach metrics for backordered lines. A line is one SKU of one order."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    unix_micros,
    when,
)

from stocktide.functions.aggregates import event_count, sum_columns
from stocktide.functions.columns import or_zero, sum_if
from stocktide.functions.stock import is_type
from stocktide.functions.times import (
    DAY,
    MINUTE,
    timestamp_literal,
    seconds_between,
    utc_date,
)
from stocktide.operators.events import timed
from stocktide.operators.levels import expand_grouping_levels
from stocktide.operators.quantiles import compute_weighted_quantiles
from stocktide.operators.timeline import Timeline, last_non_null, running_sum
from stocktide.schema import ALLOCATED, BACKORDERED, POSITION_KEY
from stocktide.workspace import materialize

LINE_KEY = ("order_id", "sku_id")

_REACH_LEVELS = {"day": ("region", "event_date"), "region": ("region",), "all": ()}

# 2**14 registers per sketch give a standard error of about 0.8%.
_SKETCH_BITS = 14


def line_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Filter to events of the given types with a non-null ``order_id`` and ``sku_id``."""
    return events.where(
        is_type(*event_types) & col("order_id").isNotNull() & col("sku_id").isNotNull()
    )


def never_allocated(lines_df: DataFrame, events: DataFrame) -> DataFrame:
    """Filter the distinct lines in ``lines_df`` to those with no allocation at any center, timestamped or not."""
    return lines_df.join(
        line_events(events, ALLOCATED).select(*LINE_KEY).distinct(),
        list(LINE_KEY),
        "anti",
    )


def open_backorders(events: DataFrame, as_of: datetime) -> DataFrame:
    """Lines that were backordered and never allocated, with their age and their place in the queue."""
    first_backorder = F.min(struct("event_time", "event_seq", "fc_id", "qty")).alias(
        "first"
    )
    lines_df = (
        timed(line_events(events, BACKORDERED))
        .groupBy(*LINE_KEY)
        .agg(first_backorder)
        .select(*LINE_KEY, "first.*")
    )
    unallocated_df = materialize(never_allocated(lines_df, events), "backorders")
    queue_timeline = Timeline.of(
        unallocated_df, POSITION_KEY, ["event_time", "event_seq"]
    ).scan(queue_place=running_sum(lit(1)), queued_qty=running_sum("qty"))
    age_micros = unix_micros(timestamp_literal(as_of)) - unix_micros("event_time")
    return queue_timeline.rows.select(
        *LINE_KEY,
        "fc_id",
        "qty",
        col("event_time").alias("backordered_time"),
        floor(age_micros / (MINUTE * 1_000_000)).alias("age_minutes"),
        "queue_place",
        (col("queued_qty") - or_zero("qty")).alias("qty_ahead"),
    )


def backorder_recovery(events: DataFrame) -> DataFrame:
    """Count backordered lines and those later allocated, with their median wait, per center and day."""
    is_backorder = is_type(BACKORDERED)
    line_events_df = line_events(events, BACKORDERED, ALLOCATED).withColumn(
        "sweep", -2 * unix_micros("event_time") + is_backorder.cast("int")
    )
    lines_df = (
        Timeline.of(line_events_df, LINE_KEY, ["sweep", "event_seq"])
        .transform(timed)
        .scan(recovered_time=last_non_null(when(~is_backorder, col("event_time"))))
        .rows.where(is_backorder)
        .groupBy(*LINE_KEY)
        .agg(
            F.min(struct("event_time", "event_seq", "fc_id", "recovered_time")).alias(
                "first"
            )
        )
        .select("first.*")
    )
    wait_counts_df = lines_df.groupBy(
        "fc_id",
        utc_date("event_time").alias("backorder_date"),
        seconds_between("event_time", "recovered_time").alias("wait"),
    ).count()
    keys = ("fc_id", "backorder_date")
    counts = {
        "line_count": F.sum("count"),
        "recovered_count": sum_if(col("wait").isNotNull(), "count"),
        "recovered_within_24h": sum_if(col("wait") <= DAY, "count"),
    }
    aggs = (count.alias(name) for name, count in counts.items())
    summary_df = compute_weighted_quantiles(
        wait_counts_df, keys, "wait", "count", {"median_wait_seconds": 0.5}, *aggs
    )
    return summary_df.select(*keys, *counts, "median_wait_seconds")


def daily_reach(events: DataFrame) -> DataFrame:
    """Count backorder events per region and day, with mergeable HLL sketches of the affected orders and SKUs."""
    # HLL sketches ignore empty strings, which are valid IDs here, so prefix every ID.
    sketches = (
        hll_sketch_agg(concat(lit("#"), column), _SKETCH_BITS).alias(name)
        for column, name in (("order_id", "orders_sketch"), ("sku_id", "skus_sketch"))
    )
    return (
        events.where(is_type(BACKORDERED))
        .groupBy(*_REACH_LEVELS["day"])
        .agg(event_count(), *sketches)
    )


def reach_rollup(daily_df: DataFrame) -> DataFrame:
    """Estimate distinct orders and SKUs per day, per region and overall from any set of ``daily_reach`` rows."""
    estimates = (
        hll_sketch_estimate(hll_union_agg(f"{name}_sketch", True)).alias(
            f"{name}_affected"
        )
        for name in ("orders", "skus")
    )
    grouped = expand_grouping_levels(daily_df, _REACH_LEVELS).groupBy(
        "level", *_REACH_LEVELS["day"]
    )
    return grouped.agg(*sum_columns("event_count"), *estimates)
