"""Named queries that compute, publish and read the core metrics."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from stocktide import catalog
from stocktide.functions.columns import or_zero
from stocktide.jobs.publish import publish_metric, run_batch
from stocktide.operators import metrics, orders
from stocktide.sources.playback import restore_source_files
from stocktide.sources.tables import read_events, read_table
from stocktide.workspace import create_scratch_dir, scratch_scope

# Columns summed to produce each table's control total.
_CONTROL_TOTALS = {
    "stock-outs": ("stock_out_count",),
    "backorders": ("backordered_qty",),
    "inventory-accuracy": ("negative_inventory_count", "mismatch_count"),
    "allocation-success": ("orders_allocated_within_10_min",),
    "allocation-lag": ("allocated_orders",),
}


def stock_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock-out count and latest stock-out time per SKU and center."""
    return metrics.stock_outs(read_events(spark, data_dir))


def backorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backordered quantity and affected order count per SKU and center."""
    return metrics.backorders(read_events(spark, data_dir))


def inventory_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative inventory and quantity mismatches per SKU and center."""
    return metrics.inventory_accuracy(read_events(spark, data_dir))


def allocation_success_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of orders allocated within ten minutes, per center and five-minute bucket."""
    return metrics.allocation_success(read_events(spark, data_dir))


def allocation_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and p95 allocation lag per SKU and center for orders with sufficient stock."""
    return metrics.allocation_lag(read_events(spark, data_dir))


def order_allocation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line to every allocation of its order, adding the lag and whether the SLA was met."""
    return orders.pair_orders(read_events(spark, data_dir))


def order_first_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line to the earliest allocation of its order."""
    return orders.first_allocations(read_events(spark, data_dir))


def batch_metrics_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on the event files and return each published table's row count and control total."""
    output_dir = create_scratch_dir(spark, "metrics")
    with scratch_scope():
        schemas = run_batch(
            spark,
            "jsonl",
            restore_source_files(read_table(spark, data_dir, "event_lines")),
            output_dir,
        )
    summaries = (
        catalog.read_metric(spark, output_dir, name, schemas[name]).agg(
            lit(catalog.find_metric(name).table).alias("table_name"),
            count("*").alias("row_count"),
            or_zero(F.sum(sum(map(col, columns)))).alias("total"),
        )
        for name, columns in _CONTROL_TOTALS.items()
    )
    return reduce(DataFrame.union, summaries)


def _publish_and_read_top(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    output_dir = create_scratch_dir(spark, "metrics")
    publish_metric(read_events(spark, data_dir), output_dir, name)
    return catalog.read_top(spark, output_dir, name)


def top_stock_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 positions by stock-out count from the published table."""
    return _publish_and_read_top(spark, data_dir, "stock-outs")


def top_backorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 positions by backordered quantity from the published table."""
    return _publish_and_read_top(spark, data_dir, "backorders")


def top_inventory_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 positions with the worst inventory accuracy from the published table."""
    return _publish_and_read_top(spark, data_dir, "inventory-accuracy")


def latest_allocation_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest allocation success buckets from the published table."""
    return _publish_and_read_top(spark, data_dir, "allocation-success")


def top_allocation_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 positions by p95 allocation lag from the published table."""
    return _publish_and_read_top(spark, data_dir, "allocation-lag")


def metric_json_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock-out metric with an extra column holding each row serialized as JSON."""
    return catalog.with_row_json(stock_outs(spark, data_dir))
