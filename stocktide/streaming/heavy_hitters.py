"""Estimates the most frequently ordered SKUs using a fixed-size sketch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, desc, lit, when

from stocktide.functions.aggregates import sum_columns
from stocktide.functions.columns import or_zero
from stocktide.functions.stock import is_type
from stocktide.schema import ORDER_CREATED
from stocktide.streaming.job import MicroBatchJob
from stocktide.workspace import materialize


class LiveHeavyHitters(MicroBatchJob):
    """Reports every SKU that accounts for more than ``share`` of all order lines.

    The state is a Misra-Gries summary, merged as in Agarwal et al., "Mergeable Summaries" (2012): add the
    batch's exact counts, then subtract the largest evicted count from every counter. Estimates never
    overcount, and undercount by less than ``1 / counters`` of all order lines. The stored row with a null
    SKU holds the exact total.
    """

    event_types = (ORDER_CREATED,)
    counters = 2000
    share = 0.005

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.summary = self.log("summary")

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.where(is_type(ORDER_CREATED) & col("sku_id").isNotNull()).select(
            "sku_id"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_total = col("sku_id").isNull()
        sku_counts = batch.groupBy("sku_id").agg(count("*").alias("orders"))
        counts = (
            materialize(sku_counts, "counts", self.spark)
            .rollup("sku_id")
            .agg(*sum_columns("orders"))
        )
        if self.summary.latest_version(before=batch_id) is not None:
            counts = (
                counts.union(self.summary.read(before=batch_id))
                .groupBy("sku_id")
                .agg(*sum_columns("orders"))
            )

        # The total sorts first, so the limit keeps the total, the counters and one extra SKU.
        top_counts = counts.orderBy(desc("orders"), asc_nulls_first("sku_id")).limit(
            self.counters + 2
        )
        decrement = top_counts.agg(
            or_zero(when(count("sku_id") > self.counters, F.min("orders")))
        ).first()[0]
        decremented = top_counts.withColumn(
            "orders", col("orders") - when(is_total, 0).otherwise(decrement)
        )
        self.summary.replace(batch_id, decremented.where(col("orders") > 0))

    def read(self) -> DataFrame:
        summary = self.summary.read()
        total = summary.agg(or_zero(F.max("orders"))).first()[0]
        is_candidate = col("orders") + total / (self.counters + 1) > total * self.share
        return summary.where(col("sku_id").isNotNull() & is_candidate).select(
            "sku_id",
            col("orders").alias("estimated_orders"),
            lit(total).cast("long").alias("total_orders"),
        )
