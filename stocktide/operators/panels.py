"""The ten dashboard panels, each computed for all views at once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    desc,
    nullifzero,
    row_number,
)

from stocktide.functions import aggregates
from stocktide.functions.columns import sum_if
from stocktide.functions.ratios import percentage, rounded_percentage
from stocktide.functions.stock import is_negative, is_stock_out, is_type
from stocktide.functions.times import DAY, MINUTE, format_time_of_day, period_start
from stocktide.operators import metrics
from stocktide.operators.matches import Matches
from stocktide.operators.views import Views, within_last
from stocktide.schema import (
    BACKORDERED,
    BUCKET_SECONDS,
    POSITION_REGION_KEY,
    POSITION_KEY,
    SLA_SECONDS,
)

SUCCESS_TARGET_PERCENT = 95
TOP_SKUS = 20


def get_matches_for_views(events: DataFrame, views: Views) -> Matches:
    """Match the order lines needed by any view's panels. Allocations are not filtered by time."""
    return Matches.of(events, keep_lines=views.with_last_day().narrow)


def success_rate(
    matches: Matches, views: Views, target: float = SUCCESS_TARGET_PERCENT
) -> DataFrame:
    """Return each view's success rate, whether it meets ``target``, and the trailing 24-hour rate."""
    in_view = within_last(col("lookback_minutes"))
    in_last_day = within_last(DAY // MINUTE)
    counts = (
        views.with_last_day()
        .cover(matches.counts())
        .groupBy("view_id")
        .agg(
            sum_if(in_view, "pair_count").alias("pair_count"),
            sum_if(in_view, "success_count").alias("success_count"),
            percentage(
                sum_if(in_last_day, "success_count"), sum_if(in_last_day, "pair_count")
            ).alias("success_rate_24h"),
        )
    )
    return views.complete(counts, "pair_count", "success_count").select(
        "view_id",
        "pair_count",
        "success_count",
        percentage("success_count", "pair_count").alias("success_rate"),
        "success_rate_24h",
        (col("success_count") * 100 >= nullifzero("pair_count") * target).alias(
            "on_track"
        ),
    )


def negative_inventory(events: DataFrame, views: Views) -> DataFrame:
    """Count negative-inventory events and affected centers per view, and flag views that need review."""
    counts = (
        views.cover(events.where(is_negative()))
        .groupBy("view_id")
        .agg(
            aggregates.negative_inventory_count(),
            count_distinct("fc_id").alias("fc_count"),
        )
    )
    return views.complete(counts, "negative_inventory_count", "fc_count").withColumn(
        "needs_review", col("negative_inventory_count") > 0
    )


def p95_lag(
    matches: Matches, views: Views, target_seconds: int = SLA_SECONDS
) -> DataFrame:
    """Return each view's exact 95th-percentile lag and whether it is strictly under the target."""
    summary = matches.lags().transform(views.cover).summary(["view_id"], {"p95": 0.95})
    return views.complete(summary, "pair_count").select(
        "view_id",
        "pair_count",
        (col("p95") / MINUTE).alias("p95_lag_minutes"),
        (col("p95") < target_seconds).alias("under_target"),
    )


def success_trend(
    matches: Matches, views: Views, bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Return the success rate per view and order-time bucket, aggregated across the view's centers."""
    return (
        views.cover(matches.counts())
        .groupBy(
            "view_id", period_start("event_time", bucket_seconds).alias("bucket_start")
        )
        .agg(*aggregates.sum_columns("pair_count", "success_count"))
        .withColumn("success_rate", rounded_percentage("success_count", "pair_count"))
    )


def lag_histogram(matches: Matches, views: Views, bin_minutes: int = 1) -> DataFrame:
    """Count matched pairs per view and lag bin. Empty bins are omitted."""
    return matches.lags().transform(views.cover).minute_bins(["view_id"], bin_minutes)


def _rank_top_skus(view_events: DataFrame, measure: Column, count: int) -> DataFrame:
    totals = view_events.groupBy("view_id", "sku_id").agg(measure)
    total_col = totals.columns[-1]
    # Spark pushes the row_number limit below the shuffle, so a view's SKUs are not all sent to one partition.
    rank = row_number().over(
        Window.partitionBy("view_id").orderBy(desc(total_col), asc_nulls_last("sku_id"))
    )
    return totals.select("view_id", rank.alias("sku_rank"), "sku_id", total_col).where(
        col("sku_rank") <= count
    )


def top_stock_out_skus(
    events: DataFrame, views: Views, count: int = TOP_SKUS
) -> DataFrame:
    """Return each view's top SKUs by stock-out count across centers."""
    return _rank_top_skus(
        views.cover(events.where(is_stock_out())), aggregates.stock_out_count(), count
    )


def top_backorder_skus(
    events: DataFrame, views: Views, count: int = TOP_SKUS
) -> DataFrame:
    """Return each view's top SKUs by backordered quantity across centers."""
    return _rank_top_skus(
        views.cover(events.where(is_type(BACKORDERED))),
        aggregates.backordered_qty(),
        count,
    )


def stock_out_details(events: DataFrame, views: Views) -> DataFrame:
    """Return the stock-out count and latest stock-out time of day per view and position, highest count first."""
    return (
        metrics.stock_outs(views.cover(events), ("view_id", *POSITION_KEY))
        .select(
            "view_id",
            *POSITION_KEY,
            col("stock_out_count").alias("count"),
            format_time_of_day("last_stock_out_time").alias("last_ts"),
        )
        .orderBy("view_id", desc("count"), *map(asc_nulls_last, POSITION_KEY))
    )


def backorder_details(events: DataFrame, views: Views) -> DataFrame:
    """Compute the backorder metric for each view."""
    return metrics.backorders(views.cover(events), ("view_id", *POSITION_REGION_KEY))


def accuracy_details(events: DataFrame, views: Views) -> DataFrame:
    """Compute the inventory accuracy metric for each view."""
    return metrics.inventory_accuracy(
        views.cover(events), ("view_id", *POSITION_REGION_KEY)
    )
