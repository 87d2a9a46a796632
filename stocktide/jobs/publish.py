"""Batch job that computes and publishes the five metric tables from events."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from stocktide.catalog import METRICS, find_metric
from stocktide.functions.stock import is_stock_issue, is_type
from stocktide.operators import metrics
from stocktide.operators.joins import in_key_sample
from stocktide.operators.matches import Matches
from stocktide.parallel import run_concurrently
from stocktide.schema import (
    ALLOCATED,
    ORDER_CREATED,
    POSITION_REGION_KEY,
    QUANTITY_FIELDS,
)
from stocktide.sources.batch import load_events
from stocktide.workspace import materialize, scratch_scope

_MATCH_METRICS = {
    "allocation-success": metrics.matched_success,
    "allocation-lag": metrics.matched_lag,
}
_STOCK_ISSUE_METRICS = {
    name: metric.compute
    for name, metric in METRICS.items()
    if name not in _MATCH_METRICS
}

# The schema of each published table, keyed by metric name.
Schemas = dict[str, StructType]


def publish_metric(events: DataFrame, output: str, name: str) -> None:
    """Compute one metric and overwrite its unpartitioned Parquet directory under ``output``."""
    with scratch_scope():
        _replace(output, name, find_metric(name).compute, events)


def publish_metrics(events: DataFrame, output: str) -> Schemas:
    """Publish all five metrics. Stock issues and matched orders are each materialized once and reused."""
    spark = events.sparkSession

    def publish_from(
        source: DataFrame | Matches, metric_fns: Mapping[str, Callable[..., DataFrame]]
    ) -> Schemas:
        writes = (
            partial(_replace, output, *entry, source) for entry in metric_fns.items()
        )
        return dict(zip(metric_fns, run_concurrently(spark, writes)))

    def publish_order_metrics() -> Schemas:
        return publish_from(
            Matches.of(events, sample=issues_and_sample.where("sampled")).stored(),
            _MATCH_METRICS,
        )

    def publish_stock_metrics() -> Schemas:
        return publish_from(issues_and_sample, _STOCK_ISSUE_METRICS)

    with scratch_scope():
        issues_and_sample = materialize(
            _scan_stock_issues_and_sample(events), "findings"
        )
        order_schemas, stock_schemas = run_concurrently(
            spark, (publish_order_metrics, publish_stock_metrics)
        )
    return order_schemas | stock_schemas


def run_batch(
    spark: SparkSession, source: str, input_path: str, output: str
) -> Schemas:
    """Read events from the given ``source`` type and publish all five metrics."""
    with scratch_scope():
        return publish_metrics(load_events(spark, source, input_path), output)


def _scan_stock_issues_and_sample(events: DataFrame) -> DataFrame:
    """In one scan, select stock issues and the ``sampled`` order lines and allocations used to detect skewed order ids.

    Each stock metric applies its own filter, so rows included only for the sample do not affect it.
    """
    is_sampled = is_type(ORDER_CREATED, ALLOCATED) & in_key_sample(
        events.sparkSession, "order_id"
    )
    flagged_df = events.select(
        "event_type",
        "event_time",
        *POSITION_REGION_KEY,
        "order_id",
        *QUANTITY_FIELDS,
        is_sampled.alias("sampled"),
    )
    return flagged_df.where(is_stock_issue() | col("sampled"))


def _replace(
    output: str,
    name: str,
    compute: Callable[..., DataFrame],
    source: DataFrame | Matches,
) -> StructType:
    metric_df = compute(source)
    metric_df.write.mode("overwrite").parquet(f"{output}/{METRICS[name].table}")
    return metric_df.schema
