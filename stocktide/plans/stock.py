"""Inventory time-series queries by position, SKU and fulfillment center."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from stocktide.jobs.current_stock import CurrentStock
from stocktide.operators import ledger, positions, products, replenishment
from stocktide.operators.events import with_event_time
from stocktide.plans.period import PERIOD_END, PERIOD_START
from stocktide.schema import POSITION_KEY
from stocktide.sources.playback import split_log_by_sequence
from stocktide.sources.tables import read_events, read_table
from stocktide.workspace import create_scratch_dir


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_event_time(read_table(spark, data_dir, "inventory_snapshots"))


def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the stock balance after each event from updates, allocations and adjustments."""
    return ledger.with_ledger(read_events(spark, data_dir)).select(
        "event_seq",
        *POSITION_KEY,
        "event_time",
        "ledger_available",
        "ledger_allocated",
        "ledger_atp"
    )


def ledger_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions whose reported stock differs from the reconstructed ledger balance."""
    return ledger.ledger_drift(read_events(spark, data_dir))


def cycle_count_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate adjustment losses and gains by fulfillment center and day, with a running net total."""
    return ledger.shrinkage(read_events(spark, data_dir))


def stock_out_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock-out's start time, end time and the quantity ordered during it."""
    return positions.find_stock_out_episodes(read_events(spark, data_dir))


def in_stock_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of the reporting period in which each position had available-to-promise stock."""
    return positions.in_stock_rate(
        read_events(spark, data_dir), PERIOD_START, PERIOD_END
    )


def position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each position's reported stock for point-in-time lookups."""
    return positions.build_position_history(read_events(spark, data_dir))


def daily_closing_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's closing stock for every day of the reporting period."""
    last_date = PERIOD_END.date() - timedelta(days=1)
    return positions.compute_daily_closing_stock(
        read_events(spark, data_dir), PERIOD_START.date(), last_date
    )


def snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each inventory snapshot against the event log as of the snapshot time."""
    return positions.reconcile_snapshots(
        _counts(spark, data_dir), read_events(spark, data_dir)
    )


def days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each position's days of cover from demand in the last week of the reporting period."""
    return positions.days_of_cover(read_events(spark, data_dir), PERIOD_END)


def current_positions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a current-stock table from snapshots, then upsert the event log in two batches."""
    table = CurrentStock(spark, create_scratch_dir(spark, "positions"))
    table.merge_snapshots(_counts(spark, data_dir))
    for batch in split_log_by_sequence(spark, data_dir, parts=2):
        table.merge_events(with_event_time(batch))
    return table.read()


def sku_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank SKUs by ordered quantity and assign ABC classes."""
    return products.assign_abc_classes(read_events(spark, data_dir))


def sku_health_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each SKU's stock-outs, backorders, accuracy and allocation success across fulfillment centers."""
    return products.build_health_scorecard(read_events(spark, data_dir))


def reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions whose period-end stock is below the reorder point for a three-day lead time."""
    return replenishment.compute_reorder_points(
        read_events(spark, data_dir), PERIOD_END
    )


def overdue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active positions with no stock confirmation in the last three days of the reporting period."""
    return replenishment.find_overdue_counts(
        read_events(spark, data_dir), _counts(spark, data_dir), PERIOD_END
    )
