"""Live tables maintained by streaming aggregations. All use partial aggregation before the shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count_if,
    explode,
    lit,
    max_by,
    struct,
    when,
    window,
)

from stocktide.functions import aggregates
from stocktide.functions.stock import has_position, is_stock_issue, is_type
from stocktide.operators import metrics
from stocktide.operators.events import timed
from stocktide.operators.messages import MESSAGE_POSITION
from stocktide.schema import (
    ALLOCATED,
    BACKORDERED,
    ORDER_CREATED,
    POSITION_REGION_KEY,
    POSITION_KEY,
    STOCK_FIELDS,
    STOCK_UPDATE,
)
from stocktide.sources.merge_table import VERSION_COL
from stocktide.streaming.job import LiveAggregate, batch_timestamp


class LiveStockOuts(LiveAggregate):
    """Maintains the stock-out metric."""

    event_types = (STOCK_UPDATE,)
    keys = POSITION_REGION_KEY

    def aggregate(self, events: DataFrame) -> DataFrame:
        return metrics.stock_outs(events)


class LiveAccuracy(LiveAggregate):
    """Maintains the inventory accuracy metric."""

    keys = POSITION_REGION_KEY

    def aggregate(self, events: DataFrame) -> DataFrame:
        return metrics.inventory_accuracy(events)


class LiveBackorders(LiveAggregate):
    """Maintains the backorder metric, with an exact distinct count of orders.

    Streaming does not support exact distinct counts, and a set of orders per key could grow without bound.
    Each backorder is therefore aggregated at two grains: by position and region for the totals, and also
    by order to detect the batch in which that order first appears. The table sums each batch's new orders.
    """

    event_types = (BACKORDERED,)
    keys = POSITION_REGION_KEY
    columns = ("backordered_qty", "orders_affected", "last_backorder_time")

    def counts(self) -> Column:
        """Return the filter condition for the events to aggregate."""
        return is_type(BACKORDERED)

    def figures(self) -> list[Column]:
        """Return the aggregate expressions for all ``columns`` except ``orders_affected``."""
        return [aggregates.backordered_qty(), aggregates.last_backorder_time()]

    def aggregate(self, events: DataFrame) -> DataFrame:
        order_keys = array_distinct(
            array(lit(None), when(is_type(BACKORDERED), col("order_id")))
        )
        return (
            events.where(self.counts())
            .withColumn("order", explode(order_keys))
            .withColumn("stamp", batch_timestamp())
            .groupBy(*POSITION_REGION_KEY, "order")
            .agg(*self.figures(), (F.min("stamp") == F.max("stamp")).alias("is_new"))
        )

    def changes(self, updated: DataFrame) -> DataFrame:
        is_total = col("order").isNull()
        new_order_count = count_if(~is_total & col("is_new"))
        return self._per_place(
            updated, new_order_count, lambda name: F.max(when(is_total, col(name)))
        )

    def merge(self, versions: DataFrame) -> DataFrame:
        return self._per_place(
            versions, F.sum("orders_affected"), lambda name: max_by(name, VERSION_COL)
        )

    def _per_place(
        self, df: DataFrame, order_count: Column, agg_fn: Callable[[str], Column]
    ) -> DataFrame:
        agg_exprs = (
            (order_count if name == "orders_affected" else agg_fn(name)).alias(name)
            for name in self.columns
        )
        return df.groupBy(*POSITION_REGION_KEY).agg(*agg_exprs)


class LiveStockMetrics(LiveBackorders):
    """Maintains the stock-out, backorder and accuracy metrics in one table."""

    event_types = ()
    columns = (
        "stock_out_count",
        "last_stock_out_time",
        *LiveBackorders.columns,
        "negative_inventory_count",
        "mismatch_count",
    )

    def counts(self) -> Column:
        return is_stock_issue()

    def figures(self) -> list[Column]:
        return [
            aggregates.stock_out_count(),
            aggregates.last_stock_out_time(),
            *super().figures(),
            aggregates.negative_inventory_count(),
            aggregates.mismatch_count(),
        ]


class LivePositions(LiveAggregate):
    """Maintains each position's latest reading from a topic. Event-time ties go to the latest message."""

    feed_columns = ("msg_time", *MESSAGE_POSITION)
    keys = POSITION_KEY

    def aggregate(self, events: DataFrame) -> DataFrame:
        reading = struct("event_time", "event_type", *STOCK_FIELDS)
        latest = max_by(
            reading, struct("event_time", "msg_time", *MESSAGE_POSITION)
        ).alias("newest")
        return (
            timed(events.where(has_position()))
            .groupBy(*POSITION_KEY)
            .agg(latest)
            .select(*POSITION_KEY, "newest.*")
        )


class LiveOverview(LiveAggregate):
    """Aggregates activity per fulfillment center over 15-minute windows that slide every 5 minutes."""

    keys = ("period_start", "fc_id")
    length = "15 minutes"
    step = "5 minutes"

    def aggregate(self, events: DataFrame) -> DataFrame:
        window_metrics = (
            timed(events)
            .groupBy(window("event_time", self.length, self.step), "fc_id")
            .agg(
                count_if(is_type(ORDER_CREATED)).alias("order_count"),
                count_if(is_type(ALLOCATED)).alias("allocation_count"),
                aggregates.stock_out_count(),
                aggregates.backordered_qty(),
                aggregates.negative_inventory_count(),
            )
        )
        bounds = (
            col(f"window.{bound}").alias(f"period_{bound}")
            for bound in ("start", "end")
        )
        return window_metrics.select(*bounds, "*").drop("window")


class LiveOrderStatus(LiveAggregate):
    """Maintains one row per order with its status and earliest creation, allocation and backorder times."""

    keys = ("order_id",)

    def aggregate(self, events: DataFrame) -> DataFrame:
        milestones = {
            ORDER_CREATED: "created_time",
            ALLOCATED: "allocated_time",
            BACKORDERED: "backordered_time",
        }
        status = (
            when(bool_or(is_type(ALLOCATED)), ALLOCATED)
            .when(bool_or(is_type(BACKORDERED)), BACKORDERED)
            .otherwise("PENDING")
        )
        return (
            events.where(is_type(*milestones) & col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(
                *(
                    F.min(when(is_type(kind), col("event_time"))).alias(name)
                    for kind, name in milestones.items()
                ),
                status.alias("status"),
                aggregates.event_count(),
            )
        )
