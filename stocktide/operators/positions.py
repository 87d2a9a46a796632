"""Reported stock per position over time. Events are ordered by time, then ``event_seq``."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from stocktide.functions.columns import as_column, sum_if
from stocktide.functions.ratios import percentage
from stocktide.functions.stock import has_position, is_type, promisable
from stocktide.functions.times import timestamp_literal, seconds_between, utc_date
from stocktide.operators.events import timed
from stocktide.operators.timeline import (
    Timeline,
    last_non_null,
    next_value,
    running_sum,
)
from stocktide.schema import (
    MISMATCH_TOLERANCE,
    ORDER_CREATED,
    POSITION_KEY,
    STOCK_FIELDS,
    STOCK_UPDATE,
)


def build_position_timeline(
    events: DataFrame, ties: tuple[str, ...] = ("event_seq",)
) -> Timeline:
    """Build a timeline of each position's timestamped events, ordered by time with ``ties`` as tiebreakers."""
    # Drop rows without a timestamp afterwards, so that skew detection does not have to parse timestamps.
    return Timeline.of(
        events.where(has_position()), POSITION_KEY, ["event_time", *ties]
    ).transform(timed)


def recency_key() -> Column:
    """Encode time and ``event_seq`` as one numeric sort key. Unlike a struct, it avoids sort-based aggregation."""
    return unix_micros("event_time").cast("decimal(18,0)") * lit(
        Decimal(2**64)
    ) + col("event_seq")


def latest(value: Column | str) -> Column:
    """Return an aggregate expression for the group's latest non-null numeric value."""
    return max_by(value, when(as_column(value).isNotNull(), recency_key()))


def join_stock_as_of(
    left: DataFrame, events: DataFrame, qty_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` to each timestamped row of ``left``: the latest non-null ``qty_col`` at or before it.

    This as-of join unions both inputs into one sorted timeline per position, so each row matches at most
    one event. ``left`` must have the position key and ``event_time`` columns.
    """
    reading_cols = {
        "asks": lit(False),
        "tie": col("event_seq"),
        output_col: col(qty_col),
    }
    readings = (
        events.where(col(qty_col).isNotNull())
        .withColumns(reading_cols)
        .select(*POSITION_KEY, "event_time", *reading_cols)
    )
    lookups = left.withColumns({"asks": lit(True), "tie": xxhash64(*left.columns)})
    timeline = build_position_timeline(
        lookups.unionByName(readings, allowMissingColumns=True), ties=("asks", "tie")
    )
    return (
        timeline.scan(**{output_col: last_non_null(output_col)})
        .rows.where("asks")
        .select(*left.columns, output_col)
    )


def find_stock_out_episodes(events: DataFrame) -> DataFrame:
    """Group consecutive zero readings into stock-out episodes, with the quantity ordered in ``[start, end)``."""
    is_order = is_type(ORDER_CREATED)
    relevant = events.where(
        is_order | (is_type(STOCK_UPDATE) & col("available_qty").isNotNull())
    ).withColumns(
        {"is_order": is_order, "reading": when(~is_order, col("available_qty"))}
    )
    is_zero = col("reading") == 0
    is_restocked = col("reading") != 0
    was_zero = col("previous").eqNullSafe(0)
    # Orders sort after readings with the same timestamp, so an episode includes orders at its start but not its end.
    scanned = build_position_timeline(relevant, ties=("is_order", "event_seq")).scan(
        previous=last_non_null("reading", before=True),
        restocks=running_sum(is_restocked.cast("int")),
    )
    episode_id = col("restocks") - when(is_restocked, 1).otherwise(0)
    return (
        scanned.rows.where(is_zero | was_zero)
        .groupBy(*POSITION_KEY, episode_id.alias("outage"))
        .agg(
            F.max(when(~was_zero, col("event_seq"))).alias("first_event_seq"),
            F.min("event_time").alias("start_time"),
            F.max(when(is_restocked, col("event_time"))).alias("end_time"),
            count_if(is_zero).alias("zero_readings"),
            sum_if(col("is_order"), "qty").alias("ordered_qty"),
        )
        .select(
            "first_event_seq",
            *POSITION_KEY,
            "start_time",
            "end_time",
            seconds_between("start_time", "end_time").alias("duration_seconds"),
            "zero_readings",
            "ordered_qty",
        )
    )


def in_stock_rate(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the percentage of seconds in ``[start, end)`` when each position had available-to-promise (ATP) stock.

    Each reported quantity applies until the next report; time before a position's first report is excluded.
    """
    reports = build_position_timeline(events.where(col("atp_qty").isNotNull())).scan(
        until=next_value("event_time")
    )
    duration = seconds_between(
        greatest("event_time", timestamp_literal(start)),
        least("until", timestamp_literal(end)),
    )
    return (
        reports.rows.where(duration > 0)
        .groupBy(*POSITION_KEY)
        .agg(
            F.sum(duration).alias("known_seconds"),
            sum_if(col("atp_qty") > 0, duration).alias("in_stock_seconds"),
        )
        .withColumn("in_stock_rate", percentage("in_stock_seconds", "known_seconds"))
    )


def build_position_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each position's reported stock. The current version has a null ``valid_to``."""
    stock = struct(*STOCK_FIELDS)
    return (
        build_position_timeline(events)
        .scan(next_time=next_value("event_time"))
        .where(~col("next_time").eqNullSafe(col("event_time")))
        .scan(previous=last_non_null(stock, before=True))
        .where(~col("previous").eqNullSafe(stock))
        .scan(valid_to=next_value("event_time"))
        .rows.select(
            *POSITION_KEY,
            col("event_time").alias("valid_from"),
            "valid_to",
            *STOCK_FIELDS,
        )
    )


def compute_daily_closing_stock(
    events: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Return each position's last reading for every day in the period, forward-filling days without events.

    All earlier history is aggregated into one opening day, so the window has one row per day.
    """
    day = greatest(utc_date("event_time"), lit(first_date - timedelta(days=1)))
    closing_stock = (
        timed(events.where(has_position()))
        .where(day <= last_date)
        .groupBy(*POSITION_KEY, day.alias("day"))
        .agg(
            F.max(struct("event_time", "event_seq", *STOCK_FIELDS)).alias("closing"),
            count("*").alias("events"),
        )
        .select(*POSITION_KEY, "day", "events", "closing.*")
    )
    next_day = lead("day").over(Window.partitionBy(*POSITION_KEY).orderBy("day"))
    date_ranges = closing_stock.withColumns(
        {
            "since": greatest("day", lit(first_date)),
            "until": coalesce(date_sub(next_day, 1), lit(last_date)),
        }
    )
    return (
        date_ranges.where(col("since") <= col("until"))
        .withColumn("stock_date", explode(sequence("since", "until")))
        .select(
            *POSITION_KEY,
            "stock_date",
            *STOCK_FIELDS,
            col("event_time").alias("reading_time"),
            when(col("stock_date") == col("day"), col("events"))
            .otherwise(0)
            .alias("event_count"),
        )
    )


def reconcile_snapshots(
    snapshots: DataFrame, events: DataFrame, tolerance: int = MISMATCH_TOLERANCE
) -> DataFrame:
    """Compare each distinct stock count with the event log's on-hand quantity as of the snapshot time."""
    counts = snapshots.select(
        *POSITION_KEY, "event_time", col("available_qty").alias("counted_qty")
    ).distinct()
    difference = col("counted_qty").cast("long") - col("logged_qty")
    status = (
        when(col("logged_qty").isNull(), "not_logged")
        .when(col("counted_qty").isNull(), "not_counted")
        .when(F.abs(difference) > tolerance, "mismatch")
        .otherwise("match")
    )
    return (
        join_stock_as_of(counts, events, "available_qty", "logged_qty")
        .withColumnRenamed("event_time", "snapshot_time")
        .withColumns({"difference": difference, "status": status})
    )


def days_of_cover(events: DataFrame, as_of: datetime) -> DataFrame:
    """Estimate how many days each position's ATP stock will last, based on demand in the week ending at ``as_of``."""
    week = timedelta(days=7)
    is_recent_demand = (
        is_type(ORDER_CREATED)
        & (col("qty") > 0)
        & (col("event_time") > timestamp_literal(as_of - week))
    )
    return (
        timed(events.where(has_position()))
        .where(col("event_time") <= timestamp_literal(as_of))
        .groupBy(*POSITION_KEY)
        .agg(
            latest("atp_qty").alias("atp_qty"),
            sum_if(is_recent_demand, "qty").alias("ordered_qty_7d"),
        )
        .where(col("atp_qty").isNotNull())
        .withColumn(
            "days_of_cover",
            try_divide(
                promisable("atp_qty").cast("long") * week.days, "ordered_qty_7d"
            ),
        )
    )
