"""Join order lines to their allocations as the shared input for success and lag metrics."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stocktide.functions.columns import or_zero
from stocktide.functions.steps import Transform, unchanged
from stocktide.functions.stock import had_stock, is_type
from stocktide.functions.times import seconds_between
from stocktide.operators.crowded_orders import SkewedOrders
from stocktide.operators.events import with_parse_barrier
from stocktide.operators.joins import find_skewed_keys, left_join_salting_nulls
from stocktide.operators.lags import Lags
from stocktide.operators.orders import compute_order_outcomes
from stocktide.schema import ALLOCATED, ORDER_CREATED, POSITION_REGION_KEY, SLA_SECONDS
from stocktide.workspace import materialize


@dataclass(frozen=True)
class Matches:
    """The line-allocation pairs of ``operators.orders.pair_orders``, enumerated only for non-skewed order ids.

    ``listed`` holds each line's ``event_time``, ``fields`` and ``had_stock``, plus ``allocated_time``. Join output
    grows quadratically for an id with thousands of events, such as a placeholder shared by many orders. Events
    for these skewed ids are kept unjoined in ``crowded``, and their metrics are computed separately.
    """

    listed: DataFrame
    crowded: DataFrame | None
    fields: tuple[str, ...]

    @classmethod
    def of(
        cls,
        events: DataFrame,
        fields: Sequence[str] = POSITION_REGION_KEY,
        keep_lines: Transform = unchanged,
        bounded: bool = False,
        sample: DataFrame | None = None,
    ) -> Self:
        """Match the order lines and allocations in ``events``.

        ``keep_lines`` filters the lines before the join. Set ``bounded`` to skip skew detection when no id can be
        skewed. A ``sample`` of the lines and allocations, selected with ``in_key_sample``, avoids the detection scan.
        """
        is_line = is_type(ORDER_CREATED)
        rows = events.where(is_type(ORDER_CREATED, ALLOCATED)).select(
            "event_seq",
            "event_type",
            "order_id",
            "event_time",
            *fields,
            had_stock().alias("had_stock"),
        )
        skewed_events = None
        if (
            not bounded
            and (skewed_ids := find_skewed_keys(rows, "order_id", sample)) is not None
        ):
            materialized = materialize(
                rows.join(skewed_ids, "order_id", "semi"), "crowded"
            )
            skewed_events = keep_lines(materialized.where(is_line)).unionByName(
                materialized.where(~is_line)
            )
            rows = rows.join(skewed_ids, "order_id", "anti")

        allocated_time = col("event_time").alias("allocated_time")
        allocations = with_parse_barrier(rows.where(is_type(ALLOCATED))).select(
            "order_id", "event_seq", allocated_time
        )
        # Force a sort-merge join: both sides grow with the event log, even if compression lowers their size estimates.
        lines = keep_lines(rows.where(is_line)).hint("merge")
        pairs = left_join_salting_nulls(
            lines, allocations, "order_id", unique="event_seq"
        )
        return cls(
            pairs.select("event_time", *fields, "had_stock", "allocated_time"),
            skewed_events,
            tuple(fields),
        )

    def stored(self) -> Self:
        """Materialize the matches for reuse by multiple consumers."""
        return replace(self, listed=materialize(self.listed, "matches"))

    def counts(self, sla_seconds: int = SLA_SECONDS) -> DataFrame:
        """Return each line's ``event_time`` and ``fields`` with partial ``pair_count`` and ``success_count`` to sum.

        A success is an allocation between 0 and ``sla_seconds`` after its order line.
        """
        within_sla = seconds_between("event_time", "allocated_time").between(
            0, sla_seconds
        )
        count_cols = {
            "pair_count": lit(1).cast("long"),
            "success_count": or_zero(within_sla),
        }
        counts = self.listed.withColumns(count_cols).select(
            "event_time", *self.fields, *count_cols
        )
        if self.crowded is None:
            return counts
        return counts.union(
            compute_order_outcomes(self.crowded, sla_seconds, self.fields).select(
                *counts.columns
            )
        )

    def lags(self) -> Lags:
        """Return the lags between order lines that had sufficient stock and their timestamped allocations."""
        listed = self.listed.where(
            col("had_stock") & col("allocated_time").isNotNull()
        ).withColumns(
            {
                "lag": seconds_between("event_time", "allocated_time"),
                "pairs": lit(1).cast("long"),
            }
        )
        if self.crowded is None:
            return Lags(listed, None)
        return Lags(
            listed,
            SkewedOrders.of(self.crowded.where(is_type(ALLOCATED) | col("had_stock"))),
        )
