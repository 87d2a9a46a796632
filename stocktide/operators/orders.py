"""Match order lines with their allocations.

``order_id`` is the only join key: an allocation at another fulfillment center is still attributed to the
order's center, and null ids never match. ``event_seq`` distinguishes duplicate events so that they can also
be distributed across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, lit, unix_seconds, when

from stocktide.functions.steps import Transform, unchanged
from stocktide.functions.stock import is_type
from stocktide.functions.times import MINUTE, seconds_between
from stocktide.operators.joins import tiled_left_join
from stocktide.operators.timeline import (
    Timeline,
    last_non_null,
    aggregate_over_key,
    running_sum,
)
from stocktide.schema import (
    ALLOCATED,
    BACKORDERED,
    ORDER_CREATED,
    POSITION_REGION_KEY,
    SLA_SECONDS,
)

LINE_FIELDS = (*POSITION_REGION_KEY, "qty", "atp_qty")


def _pair_columns(sla_seconds: int) -> list[Column]:
    lag = seconds_between("event_time", "allocated_time")
    return [
        col("order_id"),
        *(col(name).alias(f"order_{name}") for name in LINE_FIELDS),
        col("event_time").alias("order_created_time"),
        col("allocated_time"),
        (lag / MINUTE).alias("allocation_lag_minutes"),
        lag.between(0, sla_seconds).alias("allocated_within_10_min"),
        (col("atp_qty") >= col("qty")).alias("atp_available_at_order"),
    ]


def _select_lines_and_outcomes(
    events: DataFrame,
    *outcome_types: str,
    fields: Sequence[str] = LINE_FIELDS,
    common: Sequence[str] = (),
) -> DataFrame:
    """Select order lines and outcome events in one scan. Outcome rows keep ``common`` but have null ``fields``."""
    is_order = is_type(ORDER_CREATED)
    return events.where(
        is_order | (is_type(*outcome_types) & col("order_id").isNotNull())
    ).select(
        "event_seq",
        "event_type",
        "order_id",
        "event_time",
        *common,
        is_order.alias("is_order"),
        *(when(is_order, col(name)).alias(name) for name in fields),
    )


def pair_orders(events: DataFrame, sla_seconds: int = SLA_SECONDS) -> DataFrame:
    """Left join order lines to their allocations, returning one row per pair or unmatched line.

    This enumerates every pair. For aggregate metrics use ``operators.matches``, which avoids
    generating them all.
    """
    lines = events.where(is_type(ORDER_CREATED)).select(
        "order_id", "event_seq", "event_time", *LINE_FIELDS
    )
    allocated_time = col("event_time").alias("allocated_time")
    allocations = events.where(is_type(ALLOCATED)).select(
        "order_id", "event_seq", allocated_time
    )
    return tiled_left_join(lines, allocations, "order_id", unique="event_seq").select(
        *_pair_columns(sla_seconds)
    )


def first_allocations(events: DataFrame, sla_seconds: int = SLA_SECONDS) -> DataFrame:
    """Return each order line with its order's earliest allocation, so repeated allocations do not inflate counts."""
    return (
        Timeline.of(
            _select_lines_and_outcomes(events, ALLOCATED), ["order_id"], ["event_seq"]
        )
        .scan(
            allocated_time=aggregate_over_key(
                F.min, when(~col("is_order"), col("event_time"))
            )
        )
        .rows.where("is_order")
        .select("event_seq", *_pair_columns(sla_seconds))
    )


def compute_order_outcomes(
    events: DataFrame,
    sla_seconds: int = SLA_SECONDS,
    fields: Sequence[str] = LINE_FIELDS,
    keep: Transform = unchanged,
    copies: str | None = None,
) -> DataFrame:
    """Return one row per order line with ``event_seq``, ``order_id``, ``event_time``, ``fields`` and its outcome.

    * ``allocation_count``: number of allocations for the order, with or without a timestamp.
    * ``pair_count``: number of rows the line produces in ``pair_orders``.
    * ``success_count``: number of allocations between 0 and ``sla_seconds`` after the line.
    * ``lag_seconds``: time to the first allocation at or after the line.
    * ``backordered``: whether the order was ever backordered.

    A sweep-line algorithm avoids generating pairs. Each order's events are scanned from latest to earliest:
    an allocation increments a counter at its own second and decrements it once it is more than ``sla_seconds``
    ahead, so the counter's value at a line is that line's success count.

    ``keep`` filters the events by time. It is applied after skew detection so that detection does not have
    to parse timestamps. For pre-aggregated input, ``copies`` names the column with the number of events per row;
    that column is included in the result, and outcomes are still reported per individual line.
    """
    delta = col("step")
    second = unix_seconds("event_time")
    weight, common = (col(copies), [copies]) if copies else (lit(1), [])
    deltas = when(is_type(ALLOCATED), array(weight, -weight)).otherwise(array(lit(0)))
    order_events = _select_lines_and_outcomes(
        events, ALLOCATED, BACKORDERED, fields=fields, common=common
    )
    with_deltas = order_events.withColumn("step", explode(deltas))
    effective_second = when(delta < 0, second - sla_seconds - 1).otherwise(second)
    # Counter updates sort before order lines in the same second, making both ends of the SLA window inclusive.
    with_sort_key = with_deltas.withColumn(
        "sweep", -2 * effective_second + col("is_order").cast("int")
    )
    return (
        Timeline.of(with_sort_key, ["order_id"], ["sweep", "event_seq"])
        .transform(keep)
        .scan(
            in_reach=running_sum(delta),
            next_allocation=last_non_null(when(delta > 0, second)),
            allocation_count=aggregate_over_key(
                F.sum, greatest(delta, lit(0)).cast("long")
            ),
            backordered=aggregate_over_key(F.max, is_type(BACKORDERED)),
        )
        .rows.where("is_order")
        .select(
            "event_seq",
            "order_id",
            "event_time",
            *fields,
            *common,
            "allocation_count",
            greatest("allocation_count", lit(1)).alias("pair_count"),
            when(second.isNull(), 0).otherwise(col("in_reach")).alias("success_count"),
            (col("next_allocation") - second).alias("lag_seconds"),
            "backordered",
        )
    )


def compute_timestamped_outcomes(
    events: DataFrame,
    sla_seconds: int = SLA_SECONDS,
    fields: Sequence[str] = LINE_FIELDS,
    keep: Transform = unchanged,
) -> DataFrame:
    """Return ``compute_order_outcomes`` for timestamped lines, flagging those not allocated in the SLA as ``missed``."""
    outcomes = compute_order_outcomes(events, sla_seconds, fields, keep).where(
        col("event_time").isNotNull()
    )
    return outcomes.withColumn("missed", col("success_count") == 0)
