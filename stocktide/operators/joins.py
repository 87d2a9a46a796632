"""Join helpers that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    rand,
    sequence,
    when,
)

from stocktide.functions.columns import all_of
from stocktide.settings import BROADCAST_ROWS, TILE_ROWS
from stocktide.workspace import materialize

_SAMPLES_PER_TILE = 10
_MAX_TILES = 2**31
_SEED = 1

# Lookups above this row count are materialized and counted instead of being collected to the driver.
_INLINE_ROWS = 10_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def left_join_salting_nulls(
    left: DataFrame, right: DataFrame, key: str, unique: str
) -> DataFrame:
    """Left join on ``key``, salting null keys, which never match, so that they do not all land in one partition.

    The salt is a hash of the ``unique`` column, which must exist on both sides and is dropped from the result.
    """
    salt = when(col(key).isNull(), F.hash(unique)).otherwise(0)
    return (
        left.withColumn(unique, salt)
        .join(right.withColumn(unique, salt), [key, unique], "left")
        .drop(unique)
    )


def lookup_table(frame: DataFrame, rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to the smaller side of a join if its row count is within the broadcast threshold.

    Pass a known upper bound as ``rows`` to skip the count. Larger tables use a shuffle join, where
    adaptive query execution splits skewed keys on the other side.
    """
    row_count = frame.count() if rows is None else rows
    return (
        broadcast(frame)
        if row_count <= BROADCAST_ROWS.get(frame.sparkSession)
        else frame
    )


def frozen_lookup(frame: DataFrame) -> DataFrame | None:
    """Build a ``lookup_table`` from an expensive or nondeterministic but usually small result; ``None`` if empty.

    The input is evaluated eagerly so that all consumers and task retries see the same rows.
    """
    spark = frame.sparkSession
    max_rows = min(BROADCAST_ROWS.get(spark), _INLINE_ROWS)
    head = frame.limit(max_rows + 1).toArrow()
    if len(head) > max_rows:
        return lookup_table(materialize(frame, "lookup"))
    return broadcast(spark.createDataFrame(head, frame.schema)) if len(head) else None


def _get_sampling_params(spark: SparkSession) -> tuple[int, float]:
    """Return the number of sampled rows per tile and the sampling fraction."""
    tile_rows = TILE_ROWS.get(spark)
    samples_per_tile = min(_SAMPLES_PER_TILE, tile_rows)
    return samples_per_tile, samples_per_tile / tile_rows


def in_key_sample(spark: SparkSession, key: str) -> Column:
    """Return the sampling predicate for ``find_skewed_keys``, so that an existing scan can also save the sample."""
    _, fraction = _get_sampling_params(spark)
    return col(key).isNotNull() & (rand(_SEED) < fraction)


def _estimate_tiles_per_key(
    rows: DataFrame, key: str, sample: DataFrame | None = None, **conditions: Column
) -> DataFrame:
    """Estimate from a sample how many full tiles the rows matching each condition fill, per non-null key."""
    samples_per_tile, fraction = _get_sampling_params(rows.sparkSession)
    if sample is None:
        sample = rows.where(col(key).isNotNull()).sample(fraction, _SEED)
    tile_counts = (
        floor(count_if(cond) / samples_per_tile).alias(name)
        for name, cond in conditions.items()
    )
    return sample.groupBy(key).agg(*tile_counts)


def find_skewed_keys(
    rows: DataFrame, key: str, sample: DataFrame | None = None
) -> DataFrame | None:
    """Return a lookup table of keys estimated to have at least ``TILE_ROWS`` rows, or ``None`` if there are none.

    Pass the rows matching ``in_key_sample`` as ``sample`` to avoid a full scan.
    """
    return frozen_lookup(
        _estimate_tiles_per_key(rows, key, sample, tiles=lit(True))
        .where(col("tiles") > 0)
        .select(key)
    )


def tiled_left_join(
    left: DataFrame, right: DataFrame, key: str, unique: str
) -> DataFrame:
    """Left join like ``left_join_salting_nulls``, also salting each skewed key across a grid of tiles.

    A hash of ``unique`` assigns each left row to one grid row and each right row to one grid column,
    so every matching pair joins in exactly one tile. Other keys use a single tile and are not replicated.
    """
    all_keys = left.select(key, lit(True).alias("on_left")).union(
        right.select(key, lit(False))
    )
    tile_counts = _estimate_tiles_per_key(
        all_keys, key, left_tiles=col("on_left"), right_tiles=~col("on_left")
    )
    grid_sizes = frozen_lookup(
        tile_counts.where(greatest("left_tiles", "right_tiles") > 1)
    )
    if grid_sizes is None:
        return left_join_salting_nulls(left, right, key, unique)

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        side_tiles = when(col(key).isNull(), _MAX_TILES).otherwise(
            greatest(f"{side}_tiles", lit(1))
        )
        other_tiles = greatest(f"{other_side}_tiles", lit(1))
        return df.join(grid_sizes, key, "left").select(
            *df.drop(unique).columns,
            pmod(F.hash(unique), side_tiles).alias(f"{side}_tile"),
            explode(sequence(lit(0), other_tiles - 1)).alias(f"{other_side}_tile"),
            other_tiles.alias(f"{other_side}_tiles"),
        )

    join_keys = [key, "left_tile", "right_tile"]
    joined = salt_and_replicate(left, "left", "right").join(
        salt_and_replicate(right, "right", "left"), join_keys, "left"
    )
    # A key with multiple grid columns has right rows in some tile, so drop the unmatched rows from its empty tiles.
    is_valid = col("left_tiles").isNotNull() | (col("right_tiles") == 1)
    return joined.where(is_valid).drop(
        "left_tile", "right_tile", "left_tiles", "right_tiles"
    )
