"""Cover stock shortfalls with inventory from other centers. Only centers in the lookup table are considered."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, last, lead, struct, when

from stocktide.functions.columns import or_zero
from stocktide.functions.stock import is_type
from stocktide.operators.events import timed
from stocktide.operators.joins import lookup_table
from stocktide.operators.positions import latest, join_stock_as_of
from stocktide.schema import BACKORDERED, POSITION_REGION_KEY, POSITION_KEY
from stocktide.workspace import materialize


def filter_to_known_centers(events: DataFrame, centers: DataFrame) -> DataFrame:
    """Keep events with a non-null SKU and a known center, taking ``region`` from the ``centers`` lookup table."""
    return (
        events.where(col("sku_id").isNotNull())
        .drop("region")
        .join(lookup_table(centers), "fc_id")
    )


def find_reroute_options(events: DataFrame, centers: DataFrame) -> DataFrame:
    """Count the other centers that could have filled each backorder at its event time, and select the best one.

    Centers in the same region are preferred, then those with the most stock. Backorders do not deplete stock.
    """
    known_events = filter_to_known_centers(events, centers)
    backorder_events = timed(
        known_events.where(is_type(BACKORDERED) & (col("qty") > 0))
    )
    backorders = materialize(
        backorder_events.select("event_seq", "event_time", *POSITION_REGION_KEY, "qty"),
        "backorders",
    )
    # Prune the candidates to centers whose peak stock of the SKU covers the backorder.
    peak_stock = known_events.groupBy(
        "sku_id", col("fc_id").alias("other_fc_id"), col("region").alias("other_region")
    ).agg(F.max("atp_qty").alias("peak"))
    candidates = (
        backorders.join(lookup_table(materialize(peak_stock, "peaks")), "sku_id")
        .where((col("other_fc_id") != col("fc_id")) & (col("peak") >= col("qty")))
        .select(
            "event_seq",
            "event_time",
            "qty",
            "sku_id",
            col("other_fc_id").alias("fc_id"),
            (col("other_region") != col("region")).alias("is_far"),
        )
    )
    sort_key = struct("is_far", -col("stock"), "fc_id", "stock")
    options = (
        join_stock_as_of(candidates, known_events, "atp_qty", "stock")
        .where(col("stock") >= col("qty"))
        .groupBy("event_seq")
        .agg(count("*").alias("options"), F.min(sort_key).alias("best"))
    )
    return backorders.join(options, "event_seq", "left").select(
        "event_seq",
        *POSITION_KEY,
        "qty",
        or_zero("options").alias("option_count"),
        col("best.fc_id").alias("best_fc_id"),
        col("best.stock").alias("best_atp_qty"),
    )


def build_transfer_plan(events: DataFrame, centers: DataFrame) -> DataFrame:
    """Plan transfers from centers with surplus stock to over-allocated centers.

    Per SKU, surpluses and deficits are each sorted largest first and converted to cumulative sums.
    Each interval between consecutive boundaries maps to one source and one destination, and its length
    is the transfer quantity. Window partitions hold at most one row per known center.
    """
    balance = col("available_qty").cast("long") - col("allocated_qty")
    balances = (
        timed(filter_to_known_centers(events, centers).where(balance.isNotNull()))
        .groupBy(*POSITION_KEY)
        .agg(latest(balance).alias("balance"))
        .where(col("balance") != 0)
        .select(
            *POSITION_KEY,
            (col("balance") > 0).alias("gives"),
            F.abs("balance").alias("units"),
        )
    )
    units_desc_window = Window.partitionBy("sku_id").orderBy(desc("units"), "fc_id")
    end_desc_window = Window.partitionBy("sku_id").orderBy(desc("end"))
    has_surplus = col("gives")

    def accumulate_units(condition: Column) -> Column:
        return F.sum(when(condition, col("units"))).over(units_desc_window)

    def get_interval_center(condition: Column) -> Column:
        return last(when(condition, col("fc_id")), ignorenulls=True).over(
            end_desc_window
        )

    return (
        balances.withColumn(
            "end",
            when(has_surplus, accumulate_units(has_surplus)).otherwise(
                accumulate_units(~has_surplus)
            ),
        )
        .select(
            "sku_id",
            get_interval_center(has_surplus).alias("from_fc_id"),
            get_interval_center(~has_surplus).alias("to_fc_id"),
            (col("end") - lead("end", default=0).over(end_desc_window)).alias(
                "transfer_qty"
            ),
        )
        .where(
            col("from_fc_id").isNotNull()
            & col("to_fc_id").isNotNull()
            & (col("transfer_qty") > 0)
        )
    )
