"""Allocation success metric with bounded state: each bucket is written once and never updated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    floor,
    greatest,
    inline,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from stocktide.functions.aggregates import sum_columns
from stocktide.functions.stock import is_type
from stocktide.functions.times import plus_seconds
from stocktide.operators.events import timed
from stocktide.operators.metrics import success_table
from stocktide.schema import (
    ALLOCATED,
    BUCKET_SECONDS,
    EVENT_FIELDS,
    LATENESS_SECONDS,
    ORDER_CREATED,
    SLA_SECONDS,
)
from stocktide.streaming.job import MicroBatchJob
from stocktide.workspace import materialize

# A window spans the bucket plus the allocation SLA of the bucket's last order.
_WINDOW_SECONDS = BUCKET_SECONDS + SLA_SECONDS


class ClosedSuccessBuckets(MicroBatchJob):
    """Appends a topic's five-minute allocation success buckets to a table as they close.

    A bucket closes once its last order's ten-minute SLA plus the allowed lateness has elapsed. Its state
    is then evicted, and any late events for it are dropped. An order line counts once per allocation
    within the SLA, or once if it has none; allocations outside the SLA are ignored.

    Each batch advances the watermark from its own latest event and persists counts only for open buckets. A native
    streaming aggregation would first load an entire backlog into state, because its watermark lags by one batch.

    An order or allocation whose event time exceeds its message timestamp by more than the allowed lateness is
    quarantined, since one skewed clock would close every open bucket. Each batch's progress reports the count.
    """

    event_types = (ORDER_CREATED, ALLOCATED)
    feed_columns = ("msg_time",)
    lateness_seconds = LATENESS_SECONDS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.buckets = self.log("buckets")
        self.pending = self.log("pending")
        self.quarantine = self.log("quarantine")

    def prepare(self, events: DataFrame) -> DataFrame:
        filtered = timed(
            events.where(
                is_type(ORDER_CREATED)
                | (is_type(ALLOCATED) & col("order_id").isNotNull())
            )
        )
        is_ahead = col("event_time") > plus_seconds("msg_time", self.lateness_seconds)
        flagged = filtered.select(
            *EVENT_FIELDS,
            unix_seconds("event_time").alias("second"),
            is_ahead.alias("ahead"),
        )
        return flagged.observe("quarantine", count_if("ahead").alias("events"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        events = materialize(batch, "events", self.spark)
        self.quarantine.commit(batch_id, events.where("ahead").select(*EVENT_FIELDS))
        counts = _to_count_rows(events.where(~col("ahead")))
        previous_watermark = 0
        if self.pending.latest_version(before=batch_id) is not None:
            pending_counts = self.pending.read(before=batch_id)
            counts = counts.unionByName(pending_counts)
            previous_watermark = self._watermark(pending_counts)
        watermark = self._watermark(counts)

        closed_counts = _assign_windows(_aggregate_per_second(counts)).where(
            unix_seconds("window.end").between(previous_watermark + 1, watermark)
        )
        self.buckets.commit(
            batch_id, success_table(_compute_bucket_counts(closed_counts))
        )
        last_window_end = (
            floor(col("second") / BUCKET_SECONDS) * BUCKET_SECONDS + _WINDOW_SECONDS
        )
        self.pending.replace(
            batch_id, _aggregate_per_second(counts.where(last_window_end > watermark))
        )

    def read(self) -> DataFrame:
        return self.buckets.read()

    def quarantined(self) -> DataFrame:
        return self.quarantine.read()

    def _watermark(self, counts: DataFrame) -> int:
        """Return the watermark in epoch seconds. It never decreases, because the latest event stays pending."""
        return counts.agg(
            greatest(F.max("second") - self.lateness_seconds, lit(0))
        ).first()[0]


def _to_count_rows(events: DataFrame) -> DataFrame:
    is_order = is_type(ORDER_CREATED)
    fc_columns = (when(is_order, col(name)).alias(name) for name in ("fc_id", "region"))
    return events.select(
        "order_id",
        is_order.alias("is_order"),
        "second",
        *fc_columns,
        lit(1).alias("count"),
    )


def _aggregate_per_second(counts: DataFrame) -> DataFrame:
    return counts.groupBy("order_id", "is_order", "second", "fc_id", "region").agg(
        *sum_columns("count")
    )


def _assign_windows(counts: DataFrame) -> DataFrame:
    """Assign each order line to its bucket's ``window``, and each allocation to every window containing it."""
    window = F.window(
        timestamp_seconds("second"),
        f"{_WINDOW_SECONDS} seconds",
        f"{BUCKET_SECONDS} seconds",
    )
    in_bucket = col("second") < unix_seconds("window.start") + BUCKET_SECONDS
    return counts.select(window, *counts.columns).where(~col("is_order") | in_bucket)


def _compute_bucket_counts(counts: DataFrame) -> DataFrame:
    """Match order lines to allocations by order and window. Per-second counts keep the collected arrays bounded."""
    is_order = col("is_order")
    orders = counts.groupBy("window", "order_id").agg(
        collect_list(
            when(is_order, struct("second", "fc_id", "region", "count"))
        ).alias("lines"),
        collect_list(when(~is_order, struct("second", "count"))).alias("allocations"),
    )

    def add_if_within_sla(acc: Column, allocation: Column) -> Column:
        within_sla = (allocation["second"] - col("second")).between(0, SLA_SECONDS)
        return acc + when(within_sla, allocation["count"]).otherwise(0)

    order_lines = orders.select("window", "allocations", inline("lines")).withColumn(
        "successes", aggregate("allocations", lit(0).cast("long"), add_if_within_sla)
    )
    return (
        order_lines.groupBy("window", "fc_id", "region")
        .agg(
            F.sum(col("count") * greatest("successes", lit(1))).alias("pair_count"),
            F.sum(col("count") * col("successes")).alias("success_count"),
        )
        .withColumn("bucket_start", col("window.start"))
    )
