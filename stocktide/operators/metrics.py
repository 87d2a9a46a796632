"""The five core metrics. Results are unsorted; ``stocktide.catalog`` sorts them on output."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from stocktide.functions import aggregates
from stocktide.functions.ratios import rounded_percentage, rounded_ratio
from stocktide.functions.stock import is_mismatch, is_negative, is_stock_out, is_type
from stocktide.functions.times import MINUTE, period_start, plus_seconds
from stocktide.operators.events import timed
from stocktide.operators.matches import Matches
from stocktide.schema import (
    BACKORDERED,
    BUCKET_SECONDS,
    MISMATCH_TOLERANCE,
    POSITION_REGION_KEY,
    SLA_SECONDS,
)

_CENTER_KEYS = ("fc_id", "region")


def stock_outs(
    events: DataFrame, keys: tuple[str, ...] = POSITION_REGION_KEY
) -> DataFrame:
    """Return the stock-out count and latest stock-out time per key. Supports streaming DataFrames."""
    return (
        events.where(is_stock_out())
        .groupBy(*keys)
        .agg(aggregates.stock_out_count(), aggregates.last_stock_out_time())
    )


def backorders(
    events: DataFrame, keys: tuple[str, ...] = POSITION_REGION_KEY
) -> DataFrame:
    """Return the backordered quantity, exact distinct order count and latest backorder time per key."""
    return (
        events.where(is_type(BACKORDERED))
        .groupBy(*keys)
        .agg(
            aggregates.backordered_qty(),
            count_distinct("order_id").alias("orders_affected"),
            aggregates.last_backorder_time(),
        )
    )


def inventory_accuracy(
    events: DataFrame,
    keys: tuple[str, ...] = POSITION_REGION_KEY,
    tolerance: int = MISMATCH_TOLERANCE,
) -> DataFrame:
    """Count events of any type with negative stock or mismatched quantities. Supports streaming DataFrames.

    Valid events are filtered out before the shuffle, so groups with no violations are omitted.
    """
    return (
        events.where(is_negative() | is_mismatch(tolerance))
        .groupBy(*keys)
        .agg(
            aggregates.negative_inventory_count(), aggregates.mismatch_count(tolerance)
        )
    )


def success_counts(
    lines: DataFrame,
    bucket_seconds: int = BUCKET_SECONDS,
    keys: tuple[str, ...] = _CENTER_KEYS,
) -> DataFrame:
    """Sum ``pair_count`` and ``success_count`` of timestamped order lines by time bucket and ``keys``."""
    bucket = period_start("event_time", bucket_seconds).alias("bucket_start")
    return lines.groupBy(bucket, *keys).agg(
        *aggregates.sum_columns("pair_count", "success_count")
    )


def success_table(counts: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Convert ``success_counts`` to the output schema, adding the bucket end and success rate."""
    return counts.select(
        "bucket_start",
        plus_seconds("bucket_start", bucket_seconds).alias("bucket_end"),
        col("fc_id").alias("order_fc_id"),
        col("region").alias("order_region"),
        col("pair_count").alias("orders_created"),
        col("success_count").alias("orders_allocated_within_10_min"),
        rounded_percentage("success_count", "pair_count").alias(
            "allocation_success_rate"
        ),
    )


def allocation_success(
    events: DataFrame,
    bucket_seconds: int = BUCKET_SECONDS,
    sla_seconds: int = SLA_SECONDS,
) -> DataFrame:
    """Compute the rate of orders allocated within the SLA. An order counts once per allocation, or once if it has none."""
    return matched_success(
        Matches.of(events, _CENTER_KEYS, keep_lines=timed), bucket_seconds, sla_seconds
    )


def matched_success(
    matches: Matches,
    bucket_seconds: int = BUCKET_SECONDS,
    sla_seconds: int = SLA_SECONDS,
) -> DataFrame:
    """Compute ``allocation_success`` from existing matches."""
    lines = matches.counts(sla_seconds).where(col("event_time").isNotNull())
    return success_table(success_counts(lines, bucket_seconds), bucket_seconds)


def allocation_lag(events: DataFrame, quantile: float = 0.95) -> DataFrame:
    """Compute the mean and exact 95th-percentile lag of allocated orders that had sufficient stock."""
    return matched_lag(Matches.of(events), quantile)


def matched_lag(matches: Matches, quantile: float = 0.95) -> DataFrame:
    """Compute ``allocation_lag`` from existing matches."""
    return (
        matches.lags()
        .summary(POSITION_REGION_KEY, {"slow_lag": quantile})
        .select(
            *(col(name).alias(f"order_{name}") for name in POSITION_REGION_KEY),
            col("pair_count").alias("allocated_orders"),
            rounded_ratio("lag_total", col("timed_count") * MINUTE).alias(
                "avg_lag_minutes"
            ),
            (col("slow_lag") / MINUTE).alias("p95_lag_minutes"),
        )
    )
