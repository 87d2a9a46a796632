"""Clustering of SKUs by time-of-day demand profile."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, count_if, floor, lit, sqrt

from stocktide.functions.stock import is_type
from stocktide.functions.times import DAY, second_of_day
from stocktide.operators.events import timed
from stocktide.operators.joins import lookup_table
from stocktide.parallel import run_concurrently
from stocktide.schema import ORDER_CREATED
from stocktide.workspace import materialize

_BLOCKS = 6
_SHARES = [f"share_{block}" for block in range(_BLOCKS)]
_SEEDS = (1, 2, 3)
_SKUS_PER_TASK = 50_000


def demand_profiles(events: DataFrame) -> DataFrame:
    """Count each SKU's timestamped order lines and compute their share in each four-hour block of the UTC day."""
    block = floor(second_of_day("event_time") / (DAY // _BLOCKS))
    return (
        timed(events.where(is_type(ORDER_CREATED) & col("sku_id").isNotNull()))
        .groupBy("sku_id")
        .agg(
            count("*").alias("order_count"),
            *(
                (count_if(block == index) / count("*")).alias(name)
                for index, name in enumerate(_SHARES)
            ),
        )
    )


def cluster_profiles(events: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign each SKU a k-means ``cluster`` and compute its profile's ``distance`` from the centroid."""
    profiles_df = materialize(demand_profiles(events), "profiles")
    features_df = profiles_df.withColumn("features", array_to_vector(array(*_SHARES)))
    num_skus = profiles_df.count()
    if not num_skus:
        return profiles_df.select(
            "sku_id", "order_count", lit(0).alias("cluster"), lit(0.0).alias("distance")
        )

    clustered_df = _fit_best_kmeans(features_df, num_skus, num_clusters).transform(
        features_df
    )
    centroids_df = clustered_df.groupBy("cluster").agg(
        *(avg(name).alias(f"mean_{name}") for name in _SHARES)
    )
    squared_distance = sum((col(name) - col(f"mean_{name}")) ** 2 for name in _SHARES)
    return clustered_df.join(
        lookup_table(centroids_df, rows=num_clusters), "cluster"
    ).select(
        "sku_id", "order_count", "cluster", sqrt(squared_distance).alias("distance")
    )


def _fit_best_kmeans(
    features_df: DataFrame, num_skus: int, num_clusters: int
) -> KMeansModel:
    """Fit k-means with several seeds and return the model with the lowest training cost.

    A seeded run is only reproducible with the same partitioning and row order, so the profiles are
    partitioned and sorted by SKU, with a partition count that depends only on the number of SKUs.
    """
    partitioned_df = features_df.repartition(
        num_skus // _SKUS_PER_TASK + 1, "sku_id"
    ).sortWithinPartitions("sku_id")
    estimators = (
        KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=1e-5, predictionCol="cluster"
        )
        for seed in _SEEDS
    )
    models = run_concurrently(
        features_df.sparkSession,
        (partial(kmeans.fit, partitioned_df) for kmeans in estimators),
    )
    # Runs that find the same clusters differ in cost only by rounding error, so take the first within tolerance.
    min_cost = min(model.summary.trainingCost for model in models)
    return next(
        model for model in models if model.summary.trainingCost <= min_cost * (1 + 1e-9)
    )
