"""Session settings for tuning partitioning and parallelism. They do not affect query results."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import SparkContext
from pyspark.sql import SparkSession

from stocktide.errors import InvalidArgumentError


@dataclass(frozen=True)
class Setting:
    """A positive integer Spark configuration setting with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the effective value for this session."""
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise InvalidArgumentError(f"{self.key} must be at least 1, not {value}")
        return value


# Minimum rows per slice when splitting a single key's ordered rows.
SLICE_ROWS = Setting("spark.stocktide.sliceRows", 10_000)

# Target rows per key and task on each side of a many-to-many join.
TILE_ROWS = Setting("spark.stocktide.tileRows", 1_000)

# Maximum rows from a single group that a task holds in memory at once.
GROUP_ROWS = Setting("spark.stocktide.groupRows", 200_000)

# Target rows per task when shuffling full event records for grouping or sorting.
TASK_ROWS = Setting("spark.stocktide.taskRows", 500_000)

# Maximum row count for broadcasting a lookup table.
BROADCAST_ROWS = Setting("spark.stocktide.broadcastRows", 500_000)

# Maximum (order ID, second) entries broadcast for hot order IDs when searching for lag quantiles.
HOT_KEY_TIMESTAMPS = Setting("spark.stocktide.crowdedMoments", 4_000_000)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the tasks needed to stay within about ``TASK_ROWS`` rows each, with at least one task per core."""
    return max(
        math.ceil(row_count / TASK_ROWS.get(spark)),
        spark.sparkContext.defaultParallelism,
    )


def is_local(sc: SparkContext) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return sc.master.partition("[")[0] == "local"


def get_local_settings(sc: SparkContext) -> dict[str, str]:
    """Return settings for one shuffle partition per core, in local mode only since cluster core counts can change."""
    return (
        {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)}
        if is_local(sc)
        else {}
    )


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to configuration keys that are not already set."""
    missing_settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)
