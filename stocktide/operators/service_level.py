"""Allocation SLA analysis by center, time period and cause.

Window functions here run over aggregates with one row per center and period, never over individual orders.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, sqrt, unix_seconds, when

from stocktide.functions.aggregates import sum_columns
from stocktide.functions.columns import sum_if
from stocktide.functions.ratios import percentage
from stocktide.functions.stock import had_stock, is_type
from stocktide.functions.times import DAY, HOUR, MINUTE, period_start, utc_date
from stocktide.operators.backorders import LINE_KEY, line_events
from stocktide.operators.events import timed
from stocktide.operators.levels import expand_grouping_levels
from stocktide.operators.matches import Matches
from stocktide.operators.orders import compute_timestamped_outcomes
from stocktide.schema import ALLOCATED, BACKORDERED, BUCKET_SECONDS, ORDER_CREATED

_SUCCESS_LEVELS = {
    "day": ("region", "fc_id", "order_date"),
    "fc": ("region", "fc_id"),
    "region": ("region",),
    "all": (),
}
_LAG_LEVELS = {"day": ("fc_id", "order_date"), "fc": ("fc_id",), "all": ()}
_LAG_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def classify_sla_misses(events: DataFrame) -> DataFrame:
    """Count each center's SLA misses by the first matching cause, with each cause's share of the center's misses."""
    cause = (
        when(~had_stock(), "no_stock")
        .when(col("lag_seconds").isNotNull(), "slow")
        .when(col("allocation_count") > 0, "bad_clock")
        .when(col("backordered"), "backordered")
        .otherwise("no_outcome")
    )
    center_miss_count = F.sum("order_count").over(Window.partitionBy("fc_id"))
    return (
        compute_timestamped_outcomes(events)
        .where("missed")
        .groupBy("fc_id", cause.alias("cause"))
        .agg(count("*").alias("order_count"))
        .withColumn("share_of_misses", percentage("order_count", center_miss_count))
    )


def audit_allocation_rule(events: DataFrame) -> DataFrame:
    """Count each center's order lines that violate the rule "allocate in full if stock covers it".

    A line is ``oversold`` if it had insufficient stock but was allocated without any backorder, and ``refused``
    if it had sufficient stock but was backordered and never allocated. Outcomes are joined on order and SKU,
    regardless of event time.
    """
    outcomes = line_events(events, ALLOCATED, BACKORDERED).groupBy(*LINE_KEY)
    outcomes = outcomes.agg(
        every(is_type(ALLOCATED)).alias("granted"),
        every(is_type(BACKORDERED)).alias("denied"),
    )
    order_lines = (
        events.where(is_type(ORDER_CREATED) & had_stock().isNotNull())
        .groupBy(*LINE_KEY, "fc_id", had_stock().alias("covered"))
        .agg(count("*").alias("lines"), *sum_columns("qty", "atp_qty"))
    )
    is_oversold = ~col("covered") & col("granted")
    is_refused = col("covered") & col("denied")
    return (
        order_lines.join(outcomes, list(LINE_KEY), "left")
        .groupBy("fc_id")
        .agg(
            F.sum("lines").alias("line_count"),
            sum_if(is_oversold, "lines").alias("oversold_lines"),
            sum_if(is_oversold, col("qty") - col("atp_qty")).alias("oversold_qty"),
            sum_if(is_refused, "lines").alias("refused_lines"),
            sum_if(is_refused, "qty").alias("refused_qty"),
        )
    )


def success_rollup(events: DataFrame) -> DataFrame:
    """Roll up the success rate per center and day, per center, per region and overall, always from summed counts."""
    count_aggs = sum_columns("pair_count", "success_count")
    match_counts = Matches.of(events, keep_lines=timed).counts()
    daily = match_counts.groupBy(
        "region", "fc_id", utc_date("event_time").alias("order_date")
    ).agg(*count_aggs)
    return (
        expand_grouping_levels(daily, _SUCCESS_LEVELS)
        .groupBy("level", *_SUCCESS_LEVELS["day"])
        .agg(*count_aggs)
        .withColumn("success_rate", percentage("success_count", "pair_count"))
    )


def compute_rolling_success(
    events: DataFrame, bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Compute each center's success rate per bucket and over a rolling 24-hour window of bucket start times."""
    rolling_window = (
        Window.partitionBy("fc_id")
        .orderBy(unix_seconds("bucket_start"))
        .rangeBetween(1 - DAY, 0)
    )
    return (
        Matches.of(events, keep_lines=timed)
        .counts()
        .groupBy(
            "fc_id", period_start("event_time", bucket_seconds).alias("bucket_start")
        )
        .agg(*sum_columns("pair_count", "success_count"))
        .select(
            "fc_id",
            "bucket_start",
            "pair_count",
            percentage("success_count", "pair_count").alias("success_rate"),
            F.sum("pair_count").over(rolling_window).alias("pair_count_24h"),
            F.sum("success_count").over(rolling_window).alias("success_count_24h"),
        )
        .withColumn(
            "success_rate_24h", percentage("success_count_24h", "pair_count_24h")
        )
        .drop("success_count_24h")
    )


def success_drop_alerts(
    events: DataFrame, min_orders: int = 5, z_threshold: float = 3.0
) -> DataFrame:
    """Find the hours in which a center's SLA misses significantly exceed its baseline from the previous 24 hours.

    Misses are modeled as binomial, using the baseline rate with Laplace smoothing (one miss and one success).
    """
    baseline_window = (
        Window.partitionBy("fc_id")
        .orderBy(unix_seconds("hour_start"))
        .rangeBetween(-DAY, -HOUR)
    )
    hourly = (
        compute_timestamped_outcomes(events)
        .groupBy("fc_id", period_start("event_time", HOUR).alias("hour_start"))
        .agg(count("*").alias("order_count"), count_if("missed").alias("miss_count"))
        .withColumns(
            {
                "past_orders": F.sum("order_count").over(baseline_window),
                "past_misses": F.sum("miss_count").over(baseline_window),
            }
        )
    )
    miss_rate = (col("past_misses") + 1) / (col("past_orders") + 2)
    expected_misses = col("order_count") * miss_rate
    z_score = (col("miss_count") - expected_misses) / sqrt(
        expected_misses * (1 - miss_rate)
    )
    has_enough_orders = (col("order_count") >= min_orders) & (
        col("past_orders") >= min_orders
    )
    return hourly.where(has_enough_orders & (z_score > z_threshold)).select(
        "fc_id",
        "hour_start",
        "order_count",
        "miss_count",
        (miss_rate * 100).alias("expected_miss_rate"),
        z_score.alias("z_score"),
    )


def lag_percentile_rollup(events: DataFrame) -> DataFrame:
    """Compute the exact p50, p95 and p99 lag per center and day, per center and overall."""
    keys = ("level", *_LAG_LEVELS["day"])
    return (
        Matches.of(events, keep_lines=timed)
        .lags()
        .transform(lambda df: df.withColumn("order_date", utc_date("event_time")))
        .grouped(_LAG_LEVELS["day"])
        .transform(lambda df: expand_grouping_levels(df, _LAG_LEVELS))
        .summary(keys, _LAG_QUANTILES)
        .select(
            *keys,
            "pair_count",
            *(
                (col(name) / MINUTE).alias(f"{name}_lag_minutes")
                for name in _LAG_QUANTILES
            ),
        )
    )
