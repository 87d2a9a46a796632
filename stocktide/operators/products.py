"""SKU-level metrics aggregated across all centers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    length,
    lit,
    sequence,
    when,
)

from stocktide.functions import aggregates
from stocktide.functions.columns import or_zero, sum_if
from stocktide.functions.ratios import percentage
from stocktide.functions.stock import is_demand
from stocktide.operators.matches import Matches
from stocktide.operators.timeline import Timeline, running_sum
from stocktide.schema import POSITION_KEY
from stocktide.workspace import materialize

# A positive 64-bit quantity has a bit length between 1 and 63.
_NUM_BANDS = 63


def assign_abc_classes(
    events: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank SKUs by ordered quantity and assign ABC classes by the cumulative share of higher-ranked SKUs.

    To avoid a global window, SKUs are ranked within bands of equal binary order of magnitude. A lookup
    table of at most 63 rows provides the SKU and unit offsets from the higher bands.
    """
    totals = (
        events.where(is_demand())
        .groupBy("sku_id")
        .agg(F.sum("qty").alias("ordered_qty"))
    )
    skus = materialize(totals, "skus").withColumns(
        {"band": length(F.bin("ordered_qty")), "largest_first": -col("ordered_qty")}
    )
    is_higher_band = col("own_band") > col("band")
    band_offsets = (
        skus.groupBy(col("band").alias("own_band"))
        .agg(count("*").alias("skus"), F.sum("ordered_qty").alias("units"))
        .withColumn("band", explode(sequence(lit(1), lit(_NUM_BANDS))))
        .groupBy("band")
        .agg(
            sum_if(is_higher_band, "skus").alias("skus_above"),
            sum_if(is_higher_band, "units").alias("units_above"),
            F.sum("units").alias("all_units"),
        )
    )
    ranked = Timeline.of(skus, ["band"], ["largest_first", "sku_id"]).scan(
        place=running_sum(lit(1)), units=running_sum("ordered_qty")
    )
    cumulative_qty = col("units_above") + col("units")
    scaled_preceding_qty = (cumulative_qty - col("ordered_qty")) * 100
    return ranked.rows.join(broadcast(band_offsets), "band").select(
        "sku_id",
        "ordered_qty",
        (col("skus_above") + col("place")).alias("sku_rank"),
        percentage(cumulative_qty, "all_units").alias("cumulative_share"),
        when(scaled_preceding_qty < col("all_units") * a_percent, "A")
        .when(scaled_preceding_qty < col("all_units") * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def build_health_scorecard(events: DataFrame) -> DataFrame:
    """Summarize stock-outs, backorders, inventory accuracy issues and allocation success per SKU."""
    per_position = events.groupBy(*POSITION_KEY).agg(
        aggregates.stock_out_count(),
        aggregates.backordered_qty(),
        aggregates.negative_inventory_count(),
        aggregates.mismatch_count(),
    )
    stock_metrics = per_position.withColumn(
        "stock_out_fcs",
        ((col("stock_out_count") > 0) & col("fc_id").isNotNull()).cast("long"),
    )
    order_metrics = (
        Matches.of(events).counts().select("sku_id", "pair_count", "success_count")
    )
    count_cols = (
        "stock_out_count",
        "stock_out_fcs",
        "backordered_qty",
        "negative_inventory_count",
        "mismatch_count",
        "pair_count",
    )
    return (
        stock_metrics.unionByName(order_metrics, allowMissingColumns=True)
        .groupBy("sku_id")
        .agg(
            *(or_zero(F.sum(name)).alias(name) for name in count_cols),
            percentage(F.sum("success_count"), F.sum("pair_count")).alias(
                "success_rate"
            ),
        )
    )
