"""Queries for order allocation, backorder tracking and service-level analysis."""

from pyspark.sql import DataFrame, SparkSession

from stocktide.operators import (
    backorders,
    ledger,
    rebalancing,
    replenishment,
    service_level,
)
from stocktide.operators.spillover import place_backorders
from stocktide.plans.period import PERIOD_END
from stocktide.sources.tables import read_events, read_table
from stocktide.workspace import materialize


def _read_events_and_centers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_events(spark, data_dir), read_table(
        spark, data_dir, "fulfillment_centers"
    )


def order_allocation_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process orders sequentially: allocate in full if available-to-promise stock suffices, otherwise backorder."""
    return ledger.allocate_orders(read_events(spark, data_dir))


def open_backorder_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backorders that were never allocated, with their age at the period's end and their queue."""
    return backorders.open_backorders(read_events(spark, data_dir), PERIOD_END)


def backorder_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of eventually allocated backorders and time to allocation, per fulfillment center and day."""
    return backorders.backorder_recovery(read_events(spark, data_dir))


def distinct_orders_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of backordered orders and SKUs by merging materialized daily sketches."""
    return backorders.reach_rollup(
        materialize(backorders.daily_reach(read_events(spark, data_dir)), "reach")
    )


def backorder_reroute_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find other fulfillment centers with enough available-to-promise stock at the time of each backorder."""
    return rebalancing.find_reroute_options(*_read_events_and_centers(spark, data_dir))


def stock_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers from fulfillment centers with surplus stock to overcommitted ones."""
    return rebalancing.build_transfer_plan(*_read_events_and_centers(spark, data_dir))


def backorder_spillover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate open backorders from current stock at their fulfillment center, in its region, or in any region."""
    return place_backorders(*_read_events_and_centers(spark, data_dir))


def sla_miss_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify orders that miss the ten-minute SLA by cause, per fulfillment center."""
    return service_level.classify_sla_misses(read_events(spark, data_dir))


def success_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily allocation success per fulfillment center, with center, region and grand totals."""
    return service_level.success_rollup(read_events(spark, data_dir))


def success_rolling_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute and trailing 24-hour success rates per fulfillment center."""
    return service_level.compute_rolling_success(read_events(spark, data_dir))


def success_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a fulfillment center's success rate fell far below its previous-day baseline."""
    return service_level.success_drop_alerts(read_events(spark, data_dir))


def lag_percentile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return p50, p95 and p99 allocation lag per fulfillment center and day, per center, and overall."""
    return service_level.lag_percentile_rollup(read_events(spark, data_dir))


def allocation_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each fulfillment center for orders allocated without stock or denied despite available stock."""
    return service_level.audit_allocation_rule(read_events(spark, data_dir))


def unit_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of ordered units that were eventually allocated, per fulfillment center and day."""
    return replenishment.fill_rate(read_events(spark, data_dir))
