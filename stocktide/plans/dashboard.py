"""Dashboard filter and panel queries, evaluated for every saved view."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from stocktide.jobs.dashboard import PANELS, refresh_dashboard
from stocktide.operators import panels
from stocktide.operators.views import Views
from stocktide.schema import POSITION_REGION_KEY
from stocktide.sources.tables import read_events, read_table
from stocktide.workspace import create_scratch_dir


def _read_events_and_views(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Views]:
    return read_events(spark, data_dir), Views.of(
        read_table(spark, data_dir, "dashboard_views")
    )


def scoped_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events matching each view's time, fulfillment center, region and SKU filters."""
    events, views = _read_events_and_views(spark, data_dir)
    return views.cover(events).select(
        "view_id", "event_seq", "event_type", *POSITION_REGION_KEY, "event_time"
    )


def kpi_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allocation success rate, trailing 24-hour rate and on-track flag per view."""
    events, views = _read_events_and_views(spark, data_dir)
    return panels.success_rate(panels.get_matches_for_views(events, views), views)


def kpi_negative_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative-inventory events and affected fulfillment centers per view, with a review flag."""
    return panels.negative_inventory(*_read_events_and_views(spark, data_dir))


def kpi_p95_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the p95 allocation lag per view and whether it is under the ten-minute target."""
    events, views = _read_events_and_views(spark, data_dir)
    return panels.p95_lag(panels.get_matches_for_views(events, views), views)


def success_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allocation success rate per view in five-minute buckets."""
    events, views = _read_events_and_views(spark, data_dir)
    return panels.success_trend(panels.get_matches_for_views(events, views), views)


def lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of allocation lag per view, with one-minute bins."""
    events, views = _read_events_and_views(spark, data_dir)
    return panels.lag_histogram(panels.get_matches_for_views(events, views), views)


def top_stock_out_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 SKUs by stock-out count for each view."""
    return panels.top_stock_out_skus(*_read_events_and_views(spark, data_dir))


def top_backorder_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 SKUs by backordered quantity for each view."""
    return panels.top_backorder_skus(*_read_events_and_views(spark, data_dir))


def detail_stock_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the stock-out detail tab for each view."""
    return panels.stock_out_details(*_read_events_and_views(spark, data_dir))


def detail_backorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the backorder detail tab for each view."""
    return panels.backorder_details(*_read_events_and_views(spark, data_dir))


def detail_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the inventory accuracy detail tab for each view."""
    return panels.accuracy_details(*_read_events_and_views(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all ten panels and return row counts per view and panel."""
    output_dir = create_scratch_dir(spark, "dashboard")
    views_df = read_table(spark, data_dir, "dashboard_views")
    refresh_dashboard(read_events(spark, data_dir), views_df, output_dir)
    zero_counts = views_df.select(
        "view_id", explode(lit(list(PANELS))).alias("panel"), lit(0).alias("rows")
    )
    panel_dfs = (
        spark.read.schema("view_id bigint")
        .parquet(f"{output_dir}/{panel}")
        .select("view_id", lit(panel), lit(1))
        for panel in PANELS
    )
    combined_df = reduce(DataFrame.union, panel_dfs, zero_counts)
    return combined_df.groupBy("view_id", "panel").agg(F.sum("rows").alias("row_count"))
