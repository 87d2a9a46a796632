"""Reconstruct stock levels from event history and replay the allocation rule against them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, when

from stocktide.functions.aggregates import event_count
from stocktide.functions.columns import or_zero, sum_if
from stocktide.functions.stock import has_position, is_negative, is_type, promisable
from stocktide.operators.claims import is_granted, apply_claims
from stocktide.operators.events import timed
from stocktide.operators.positions import build_position_timeline
from stocktide.operators.timeline import last_non_null, running_sum
from stocktide.schema import (
    ALLOCATED,
    BACKORDERED,
    INSUFFICIENT_ATP,
    INVENTORY_ADJUSTMENT,
    MISMATCH_TOLERANCE,
    ORDER_CREATED,
    POSITION_KEY,
    STOCK_UPDATE,
)


def _qty_of(event_type: str) -> Column:
    return or_zero(when(is_type(event_type), col("qty")))


def with_ledger(events: DataFrame) -> DataFrame:
    """Return each position's timestamped events with ``ledger_available``, ``ledger_allocated`` and ``ledger_atp``.

    Each position starts at zero. A stock update resets it, an adjustment adds to the on-hand quantity and an
    allocation adds to the reserved quantity. Each value is the running sum of all movements, plus the offset
    between the reported quantity and that sum at the latest stock update.
    """

    def compute_offset(reported_col: str, running_sum_col: str) -> Column:
        return when(is_type(STOCK_UPDATE), or_zero(reported_col) - col(running_sum_col))

    timeline = (
        build_position_timeline(events)
        .scan(
            adjusted=running_sum(_qty_of(INVENTORY_ADJUSTMENT)),
            reserved=running_sum(_qty_of(ALLOCATED)),
        )
        .scan(
            available_base=last_non_null(compute_offset("available_qty", "adjusted")),
            allocated_base=last_non_null(compute_offset("allocated_qty", "reserved")),
        )
    )
    available = col("adjusted") + or_zero("available_base")
    allocated = col("reserved") + or_zero("allocated_base")
    return timeline.rows.select(
        *events.columns,
        available.alias("ledger_available"),
        allocated.alias("ledger_allocated"),
        promisable(available - allocated).alias("ledger_atp"),
    )


def ledger_drift(events: DataFrame, tolerance: int = MISMATCH_TOLERANCE) -> DataFrame:
    """Find positions whose reported stock drifts from the ledger, which suggests missing or duplicate events."""
    drift = greatest(
        F.abs(col("available_qty") - col("ledger_available")),
        F.abs(col("allocated_qty") - col("ledger_allocated")),
    )
    return (
        with_ledger(events)
        .groupBy(*POSITION_KEY)
        .agg(
            event_count(),
            count_if(drift > tolerance).alias("drift_count"),
            F.min(when(drift > tolerance, col("event_time"))).alias("first_drift_time"),
            F.max(drift).alias("max_drift"),
        )
        .where(col("drift_count") > 0)
    )


def stock_claims(events: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert updates, adjustments and orders into the resets, changes and claims that ``apply_claims`` expects.

    Decisions depend only on the on-hand quantity minus the reserved quantity, so a single balance is tracked.
    Recorded allocations and backorders are excluded because they are the decisions being recomputed.
    """
    return events.where(
        has_position() & is_type(STOCK_UPDATE, INVENTORY_ADJUSTMENT, ORDER_CREATED)
    ).select(
        *POSITION_KEY,
        *passthrough_cols,
        "event_seq",
        "order_id",
        is_type(ORDER_CREATED).alias("is_order"),
        when(
            is_type(STOCK_UPDATE), or_zero("available_qty") - or_zero("allocated_qty")
        ).alias("reset"),
        _qty_of(INVENTORY_ADJUSTMENT).alias("change"),
        _qty_of(ORDER_CREATED).alias("claim"),
    )


def decisions(applied_claims: DataFrame) -> DataFrame:
    """Return each order's prior available-to-promise (ATP) stock and decision from the applied ``stock_claims``."""
    return applied_claims.where("is_order").select(
        "event_seq",
        "order_id",
        *POSITION_KEY,
        promisable("balance").alias("atp_before"),
        when(is_granted(), ALLOCATED).otherwise(BACKORDERED).alias("decision"),
        when(~is_granted(), INSUFFICIENT_ATP).alias("reason"),
    )


def allocate_orders(events: DataFrame) -> DataFrame:
    """Process orders chronologically, allocating each in full if ATP stock covers it and backordering it otherwise."""
    return decisions(
        apply_claims(build_position_timeline(stock_claims(events, "event_time")))
    )


def shrinkage(events: DataFrame) -> DataFrame:
    """Sum units lost and found in adjustments per fulfillment center and day, with a running net per center."""
    qty = or_zero("qty")
    cumulative_window = Window.partitionBy("fc_id").orderBy("event_date")
    return (
        timed(events.where(is_type(INVENTORY_ADJUSTMENT)))
        .groupBy("fc_id", "event_date")
        .agg(
            count("*").alias("adjustment_count"),
            sum_if(qty < 0, -qty).alias("units_lost"),
            sum_if(qty > 0, qty).alias("units_found"),
            count_if(is_negative() & (col("available_qty") >= qty)).alias(
                "turned_negative"
            ),
        )
        .withColumn(
            "running_net_units",
            F.sum(col("units_found") - col("units_lost")).over(cumulative_window),
        )
    )
