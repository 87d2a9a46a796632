"""Named aggregates over events, shared by the batch, dashboard and streaming tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from stocktide.functions.columns import sum_if
from stocktide.functions.stock import is_mismatch, is_negative, is_stock_out, is_type
from stocktide.schema import BACKORDERED, MISMATCH_TOLERANCE


def event_count() -> Column:
    """Count all events."""
    return count("*").alias("event_count")


def stock_out_count() -> Column:
    """Count stock updates with zero units on hand."""
    return count_if(is_stock_out()).alias("stock_out_count")


def last_stock_out_time() -> Column:
    """Return the event time of the latest stock-out."""
    return F.max(when(is_stock_out(), col("event_time"))).alias("last_stock_out_time")


def backordered_qty() -> Column:
    """Sum backordered units. Later allocations do not reduce the total."""
    return sum_if(is_type(BACKORDERED), "qty").alias("backordered_qty")


def last_backorder_time() -> Column:
    """Return the event time of the latest backorder."""
    return F.max(when(is_type(BACKORDERED), col("event_time"))).alias(
        "last_backorder_time"
    )


def negative_inventory_count() -> Column:
    """Count events with a negative on-hand quantity."""
    return count_if(is_negative()).alias("negative_inventory_count")


def mismatch_count(tolerance: int = MISMATCH_TOLERANCE) -> Column:
    """Count events where ``available_qty`` differs from ``atp_qty + allocated_qty`` by more than ``tolerance``."""
    return count_if(is_mismatch(tolerance)).alias("mismatch_count")


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [F.sum(name).alias(name) for name in names]
