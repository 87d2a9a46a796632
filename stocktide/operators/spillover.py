"""Allocate current stock to open backorders, falling back from the home center to other centers."""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, pmod, struct, xxhash64

from stocktide.functions import kernels
from stocktide.operators.backorders import LINE_KEY, line_events, never_allocated
from stocktide.operators.claims import balance_after, is_granted, apply_claims
from stocktide.operators.joins import lookup_table
from stocktide.operators.rebalancing import filter_to_known_centers
from stocktide.operators.timeline import Timeline
from stocktide.schema import BACKORDERED, POSITION_KEY
from stocktide.settings import GROUP_ROWS, get_shuffle_partitions
from stocktide.workspace import materialize

_REQUEST_COLUMNS = ("event_seq", "order_id", "sku_id", "qty", "home")


def place_backorders(events: DataFrame, centers: DataFrame) -> DataFrame:
    """Return the center and round in which each open backorder is placed; both are null if no center can fill it.

    Requests try one center per round: their home center, then the others in its region, then the rest. In
    each round a center processes requests in log order, with no partial fills.

    SKUs are independent, so one task runs all rounds for a hash bucket of SKUs. Skewed SKUs with too many
    requests for one task use one distributed pass per round instead.
    """
    routes = kernels.RoutingTable(dict(centers.select("fc_id", "region").collect()))
    known_events = filter_to_known_centers(events, centers)
    requests = materialize(_get_open_requests(known_events, events), "requests")
    stock = (
        known_events.where(col("atp_qty").isNotNull())
        .groupBy(*POSITION_KEY)
        .agg(max_by("atp_qty", "event_seq").cast("long").alias("stock"))
        .where(col("stock") > 0)
    )

    max_group_rows = GROUP_ROWS.get(events.sparkSession)
    request_counts = requests.groupBy("sku_id").count()
    is_skewed = col("count") > max_group_rows
    num_requests, num_skewed_skus = request_counts.agg(
        F.sum("count"), count_if(is_skewed)
    ).first()
    num_buckets = max(
        get_shuffle_partitions(events.sparkSession),
        (num_requests or 0) // max_group_rows,
    )
    non_skewed_stock = stock.join(request_counts.where(~is_skewed), "sku_id", "semi")
    if not num_skewed_skus:
        return _place_with_cogroup(
            requests, non_skewed_stock, routes, num_buckets
        ).drop("home")

    skewed_skus = lookup_table(request_counts.where(is_skewed), num_skewed_skus)
    non_skewed_result = _place_with_cogroup(
        requests.join(skewed_skus, "sku_id", "anti"),
        non_skewed_stock,
        routes,
        num_buckets,
    )
    skewed_result = _place_iteratively(
        requests.join(skewed_skus, "sku_id", "semi"),
        stock.join(skewed_skus, "sku_id", "semi"),
        routes,
    )
    return non_skewed_result.unionByName(skewed_result).drop("home")


def _get_open_requests(known_events: DataFrame, events: DataFrame) -> DataFrame:
    first_backorder = F.min(
        struct("event_seq", "qty", col("fc_id").alias("home"))
    ).alias("first")
    lines = (
        line_events(known_events, BACKORDERED)
        .where(col("qty") > 0)
        .groupBy(*LINE_KEY)
        .agg(first_backorder)
    )
    return never_allocated(lines, events).select(*LINE_KEY, "first.*")


def _mark_unplaced(requests: DataFrame) -> DataFrame:
    return requests.select(*_REQUEST_COLUMNS).withColumns(
        {
            "placed_fc_id": lit(None).cast("string"),
            "placed_round": lit(None).cast("int"),
        }
    )


def _place_with_cogroup(
    requests: DataFrame,
    stock: DataFrame,
    routes: kernels.RoutingTable,
    num_buckets: int,
) -> DataFrame:
    def place_bucket(bucket_requests: pa.Table, bucket_stock: pa.Table) -> pa.Table:
        return kernels.allocate_with_spillover(
            routes, bucket_requests.drop_columns("bundle"), bucket_stock
        )

    bucket = pmod(xxhash64("sku_id"), lit(num_buckets)).alias("bundle")
    grouped = requests.select(*_REQUEST_COLUMNS, bucket).groupBy("bundle")
    return grouped.cogroup(stock.select("*", bucket).groupBy("bundle")).applyInArrow(
        place_bucket, _mark_unplaced(requests).schema
    )


def _place_iteratively(
    pending: DataFrame, stock: DataFrame, routes: kernels.RoutingTable
) -> DataFrame:
    placements = []
    for attempt in range(len(routes.centers)):
        targets = pa.table(
            {
                "home": routes.centers,
                "fc_id": [routes.asked(home, attempt) for home in routes.centers],
            }
        )
        targets = lookup_table(
            pending.sparkSession.createDataFrame(targets), len(targets)
        )
        claims = (
            pending.select(*_REQUEST_COLUMNS)
            .join(targets, "home")
            .withColumn("claim", col("qty").cast("long"))
        )
        # Stock rows have a null event_seq, so they sort before their position's requests.
        rows = claims.unionByName(
            stock.withColumnRenamed("stock", "reset"), allowMissingColumns=True
        )
        rows = rows.fillna({"claim": 0}).withColumn("change", lit(0).cast("long"))
        ledger = materialize(
            apply_claims(Timeline.of(rows, POSITION_KEY, ["event_seq"])), "placements"
        )

        outcomes = ledger.where(col("event_seq").isNotNull())
        placements.append(
            outcomes.where(is_granted()).select(
                *_REQUEST_COLUMNS, "fc_id", lit(attempt + 1)
            )
        )
        pending = outcomes.where(~is_granted())
        stock = (
            ledger.groupBy(*POSITION_KEY)
            .agg(F.min(balance_after()).alias("stock"))
            .where(col("stock") > 0)
        )
        if pending.isEmpty() or stock.isEmpty():
            break
    return reduce(DataFrame.union, placements, _mark_unplaced(pending))
