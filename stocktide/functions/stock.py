"""Row-level inventory predicates and expressions for events."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from stocktide.functions.columns import as_column, or_zero
from stocktide.schema import (
    BACKORDERED,
    MISMATCH_TOLERANCE,
    ORDER_CREATED,
    STOCK_UPDATE,
)


def is_type(*event_types: str) -> Column:
    """Check whether the event type exactly matches one of ``event_types``."""
    return col("event_type").isin(*event_types)


def has_position() -> Column:
    """Check whether both ``sku_id`` and ``fc_id`` are non-null."""
    return col("sku_id").isNotNull() & col("fc_id").isNotNull()


def is_stock_out() -> Column:
    """Check for a stock update with zero units on hand. Consecutive zero readings each count as a stock-out."""
    return is_type(STOCK_UPDATE) & (col("available_qty") == 0)


def is_negative() -> Column:
    """Check whether the on-hand quantity is negative."""
    return col("available_qty") < 0


def is_mismatch(tolerance: int = MISMATCH_TOLERANCE) -> Column:
    """Check whether ``available_qty`` differs from ``atp_qty + allocated_qty`` by more than ``tolerance``."""
    return (
        F.abs(or_zero("available_qty") - or_zero("atp_qty") - or_zero("allocated_qty"))
        > tolerance
    )


def is_stock_issue() -> Column:
    """Check whether the event counts towards the stock-out, backorder or inventory accuracy metric."""
    return is_stock_out() | is_type(BACKORDERED) | is_negative() | is_mismatch()


def is_demand() -> Column:
    """Check whether the event is an order line with a non-null SKU and a positive quantity."""
    return is_type(ORDER_CREATED) & col("sku_id").isNotNull() & (col("qty") > 0)


def had_stock() -> Column:
    """Check whether available-to-promise stock covered the order when placed; null if either quantity is null."""
    return col("atp_qty") >= col("qty")


def promisable(balance: Column | str) -> Column:
    """Return the available-to-promise quantity: ``balance`` (on hand minus reserved), floored at 0."""
    return greatest(as_column(balance), lit(0))
