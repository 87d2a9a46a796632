"""Replenishment metrics: reorder points, overdue stock counts and fill rate."""

import math
from datetime import datetime, timedelta
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from stocktide.functions.aggregates import sum_columns
from stocktide.functions.columns import sum_if
from stocktide.functions.ratios import WIDE_INTEGER, percentage
from stocktide.functions.stock import has_position, is_demand, is_type, promisable
from stocktide.functions.times import (
    DAY,
    HOUR,
    timestamp_literal,
    seconds_between,
    utc_date,
)
from stocktide.operators.backorders import LINE_KEY, line_events
from stocktide.operators.events import timed
from stocktide.schema import ALLOCATED, ORDER_CREATED, POSITION_KEY, STOCK_UPDATE


def compute_reorder_points(
    events: DataFrame,
    as_of: datetime,
    history_days: int = 14,
    lead_days: int = 3,
    service_level: float = 0.95,
) -> DataFrame:
    """Return positions whose available-to-promise stock is below their reorder point, with the shortfall.

    The reorder point covers lead-time demand with probability ``service_level``. Daily demand is modeled as
    normal, with the mean and standard deviation of the ``history_days`` before ``as_of``. Days without
    orders count as zero demand.
    """
    days_ago = floor(
        (seconds_between("event_time", timestamp_literal(as_of)) - 1) / DAY
    )
    atp_reading = when(
        col("atp_qty").isNotNull(), struct("event_time", "event_seq", "atp_qty")
    )
    daily = (
        timed(events.where(has_position()))
        .where(days_ago >= 0)
        .groupBy(*POSITION_KEY, least(days_ago, lit(history_days)))
        .agg(
            sum_if(is_demand() & (days_ago < history_days), "qty").alias("units"),
            F.max(atp_reading).alias("report"),
        )
    )
    units = col("units").cast(WIDE_INTEGER)
    # Use integer arithmetic until the square root, so that constant demand has a standard deviation of exactly 0.
    scaled_variance = F.sum(units * units) * history_days - F.sum(units) * F.sum(units)
    demand = daily.groupBy(*POSITION_KEY).agg(
        F.max("report")["atp_qty"].alias("atp_qty"),
        F.sum("units").alias("ordered_qty"),
        (sqrt(scaled_variance) / history_days).alias("daily_stddev"),
    )
    safety_stock = col("daily_stddev") * (
        NormalDist().inv_cdf(service_level) * math.sqrt(lead_days)
    )
    return (
        demand.withColumn(
            "reorder_point",
            ceil(col("ordered_qty") * lead_days / history_days + safety_stock),
        )
        .withColumn("shortfall_qty", col("reorder_point") - promisable("atp_qty"))
        .where(col("atp_qty").isNotNull() & (col("shortfall_qty") > 0))
    )


def find_overdue_counts(
    events: DataFrame,
    snapshots: DataFrame,
    as_of: datetime,
    max_age: timedelta = timedelta(days=3),
) -> DataFrame:
    """Find positions that were never confirmed, or last confirmed over ``max_age`` ago and have had events since.

    A stock count or stock update confirms a position if it includes the on-hand quantity.
    """
    has_reading = col("available_qty").isNotNull()
    event_rows = events.select(
        *POSITION_KEY,
        "event_time",
        (is_type(STOCK_UPDATE) & has_reading).alias("confirms"),
    )
    snapshot_rows = snapshots.where(has_reading).select(
        *POSITION_KEY, "event_time", lit(True)
    )
    confirmed_at = col("last_confirmed_time")
    last_event_at = col("last_event_time")
    return (
        timed(event_rows.union(snapshot_rows).where(has_position()))
        .where(col("event_time") <= timestamp_literal(as_of))
        .groupBy(*POSITION_KEY)
        .agg(
            F.max(when(col("confirms"), col("event_time"))).alias(
                "last_confirmed_time"
            ),
            F.max("event_time").alias("last_event_time"),
        )
        .where(
            confirmed_at.isNull()
            | (
                (confirmed_at < timestamp_literal(as_of - max_age))
                & (last_event_at > confirmed_at)
            )
        )
        .withColumn(
            "unconfirmed_hours",
            floor(seconds_between(confirmed_at, timestamp_literal(as_of)) / HOUR),
        )
    )


def fill_rate(events: DataFrame) -> DataFrame:
    """Compute the percentage of ordered units allocated per center and day, regardless of allocation lag.

    A line is one SKU of one order, attributed to the center and day of its first timestamped order event.
    Allocations from any center count towards it, capped at the ordered quantity.
    """
    is_order = is_type(ORDER_CREATED) & col("event_time").isNotNull()
    order_lines = (
        line_events(events, ORDER_CREATED, ALLOCATED)
        .where(col("qty") > 0)
        .groupBy(*LINE_KEY)
        .agg(
            F.min(when(is_order, struct("event_time", "event_seq", "fc_id"))).alias(
                "first"
            ),
            sum_if(is_order, "qty").alias("ordered_qty"),
            sum_if(is_type(ALLOCATED), "qty").alias("allocated"),
        )
        .where(col("ordered_qty") > 0)
        .withColumn("filled_qty", least("ordered_qty", "allocated"))
    )
    return (
        order_lines.groupBy(
            col("first.fc_id").alias("fc_id"),
            utc_date("first.event_time").alias("order_date"),
        )
        .agg(
            count("*").alias("line_count"),
            count_if(col("filled_qty") == col("ordered_qty")).alias("filled_lines"),
            *sum_columns("ordered_qty", "filled_qty"),
        )
        .withColumn("fill_rate", percentage("filled_qty", "ordered_qty"))
    )
