"""Catalog of published metric tables, with lookup by public name and top-N reads."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last
from pyspark.sql.types import StructType

from stocktide.errors import InvalidArgumentError, NotPublishedError, UnknownMetricError
from stocktide.files import SharedPath
from stocktide.functions.json_text import json_object
from stocktide.operators import metrics
from stocktide.schema import POSITION_REGION_KEY

DEFAULT_LIMIT = 50
MAX_LIMIT = 500


@dataclass(frozen=True)
class Metric:
    """A metric's table directory, compute function and sort order: ``rank_by`` descending, then ``ties`` ascending."""

    table: str
    compute: Callable[[DataFrame], DataFrame]
    rank_by: tuple[str, ...]
    ties: tuple[str, ...] = POSITION_REGION_KEY

    def ranking(self) -> list[Column]:
        """Return sort expressions that define a total order over the table's rows, with nulls last."""
        return [*map(desc_nulls_last, self.rank_by), *map(asc_nulls_last, self.ties)]


# Metric definitions, keyed by public name.
METRICS = {
    "stock-outs": Metric(
        "stock_outs", metrics.stock_outs, ("stock_out_count", "last_stock_out_time")
    ),
    "backorders": Metric(
        "backorders", metrics.backorders, ("backordered_qty", "orders_affected")
    ),
    "inventory-accuracy": Metric(
        "inventory_accuracy",
        metrics.inventory_accuracy,
        ("negative_inventory_count", "mismatch_count"),
    ),
    "allocation-success": Metric(
        "allocation_success_5m",
        metrics.allocation_success,
        ("bucket_start",),
        ("order_fc_id", "order_region"),
    ),
    "allocation-lag": Metric(
        "allocation_lag",
        metrics.allocation_lag,
        ("p95_lag_minutes",),
        ("order_sku_id", "order_fc_id", "order_region"),
    ),
}


def find_metric(name: str) -> Metric:
    """Look up a metric by its public name."""
    if name not in METRICS:
        raise UnknownMetricError(
            f"There is no metric {name!r}; choose from {', '.join(sorted(METRICS))}."
        )
    return METRICS[name]


def published_metrics(spark: SparkSession, root: str) -> list[str]:
    """List the public names of the metrics published under ``root``."""
    existing_tables = set(SharedPath(spark, root).names())
    return sorted(
        name for name, metric in METRICS.items() if metric.table in existing_tables
    )


def read_metric(
    spark: SparkSession, root: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a published table by its public name. Pass ``schema`` to skip the schema inference job."""
    location = f"{root}/{find_metric(name).table}"
    if not SharedPath(spark, location).exists():
        raise NotPublishedError(
            f"The metric {name!r} has not been published at {location}."
        )
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(location)


def read_top(
    spark: SparkSession, root: str, name: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the top ``limit`` rows of a metric in rank order. An out-of-range limit is rejected, not clamped."""
    if type(limit) is not int or not 1 <= limit <= MAX_LIMIT:
        raise InvalidArgumentError(
            f"The limit must be an integer from 1 to {MAX_LIMIT}, not {limit!r}."
        )
    return (
        read_metric(spark, root, name)
        .orderBy(*find_metric(name).ranking())
        .limit(limit)
    )


def with_row_json(df: DataFrame) -> DataFrame:
    """Add a ``row_json`` column containing the whole row serialized as a JSON object."""
    return df.withColumn("row_json", json_object(df.columns))


def top_as_json(
    spark: SparkSession, root: str, name: str, limit: int = DEFAULT_LIMIT
) -> str:
    """Serialize the result of ``read_top`` as JSON with the keys ``table`` (metric name), ``count`` and ``rows``."""
    top_rows = (
        with_row_json(read_top(spark, root, name, limit)).select("row_json").collect()
    )
    return json.dumps(
        {
            "table": name,
            "count": len(top_rows),
            "rows": [json.loads(text) for (text,) in top_rows],
        }
    )
