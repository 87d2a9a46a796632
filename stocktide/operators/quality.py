"""Data quality checks for events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    when,
    xxhash64,
)

from stocktide.functions.aggregates import sum_columns
from stocktide.functions.columns import any_of, sum_if
from stocktide.functions.json_text import (
    has_mistyped_field,
    is_blank,
    parse_json,
    parsed_object,
)
from stocktide.functions.stock import is_type
from stocktide.operators.events import with_event_time
from stocktide.operators.joins import find_skewed_keys, lookup_table
from stocktide.operators.timeline import Timeline, aggregate_over_key
from stocktide.schema import (
    ALLOCATED,
    BACKORDERED,
    EVENT_FIELDS,
    EVENT_SCHEMA,
    EVENT_TYPES,
    ORDER_CREATED,
    REQUIRED_FIELDS,
)
from stocktide.settings import estimate_task_count

VALID = "valid"


def _with_lookup_region(df: DataFrame, centers: DataFrame) -> DataFrame:
    regions = centers.select("fc_id", col("region").alias("listed_region"))
    return df.join(lookup_table(regions), "fc_id", "left").select(
        *df.columns, "listed_region"
    )


def with_region(
    events: DataFrame, centers: DataFrame, strict: bool = True
) -> DataFrame:
    """Replace each event's region with its center's region and add a ``status``: ok, corrected or unknown_fc.

    In ``strict`` mode an unknown center fails the job instead, regardless of column pruning.
    """
    lookup_region = col("listed_region")
    joined = _with_lookup_region(events, centers)
    if strict:
        error_message = concat(
            lit("Unknown fulfillment center: "), coalesce("fc_id", lit("null"))
        )
        joined = joined.where(
            assert_true(lookup_region.isNotNull(), error_message).isNull()
        )
    status = (
        when(lookup_region.isNull(), "unknown_fc")
        .when(col("region") == lookup_region, "ok")
        .otherwise("corrected")
    )
    return joined.withColumns({"status": status, "region": lookup_region}).drop(
        "listed_region"
    )


def validate_lines(lines: DataFrame, centers: DataFrame) -> DataFrame:
    """Parse each non-blank ``line_text`` into an event and add a ``status``: the first failed check, or valid."""
    parsed = lines.where(~is_blank("line_text")).withColumn(
        "parsed", parse_json("line_text", EVENT_SCHEMA)
    )
    decoded = parsed.withColumn("event", parsed_object("parsed")).select("*", "event.*")
    status = (
        when(col("event").isNull(), "not_json")
        .when(
            any_of(coalesce(name, lit("")) == "" for name in REQUIRED_FIELDS),
            "missing_field",
        )
        .when(~is_type(*EVENT_TYPES), "unknown_type")
        .when(col("event_time").isNull(), "bad_time")
        .when(has_mistyped_field("parsed"), "bad_quantity")
        .when(col("listed_region").isNull(), "unknown_fc")
        .otherwise(VALID)
    )
    return _with_lookup_region(with_event_time(decoded), centers).select(
        *lines.columns,
        status.alias("status"),
        *EVENT_FIELDS,
        "event_time",
        "event_date",
    )


def deduplicate(events: DataFrame) -> DataFrame:
    """Return one row per distinct event, with its first ``event_seq`` and its number of ``copies``.

    Most events are unique, so map-side aggregation would hold a task's entire input in memory. Events are first
    repartitioned based on the row count. Only heavily duplicated events (skewed keys) are aggregated map-side.
    """
    hashed = events.select(
        "event_seq", *EVENT_FIELDS, xxhash64(*EVENT_FIELDS).alias("digest")
    )
    skewed_keys = find_skewed_keys(hashed, "digest")
    non_skewed = (
        hashed if skewed_keys is None else hashed.join(skewed_keys, "digest", "anti")
    )
    deduped = _aggregate_duplicates(
        non_skewed.repartition(
            estimate_task_count(events.sparkSession, events.count()), *EVENT_FIELDS
        )
    )
    return (
        deduped
        if skewed_keys is None
        else deduped.union(
            _aggregate_duplicates(hashed.join(skewed_keys, "digest", "semi"))
        )
    )


def _aggregate_duplicates(events: DataFrame) -> DataFrame:
    return (
        events.groupBy(*EVENT_FIELDS)
        .agg(F.min("event_seq").alias("event_seq"), count("*").alias("copies"))
        .select("event_seq", *EVENT_FIELDS, "copies")
    )


def find_order_anomalies(events: DataFrame) -> DataFrame:
    """Find orders with inconsistent events, returning one row per order and anomaly type.

    * ``no_order``: outcomes without any order line.
    * ``no_outcome``: lines that were neither allocated nor backordered.
    * ``extra_allocation``: allocations in excess of the number of lines.
    * ``allocated_early``: allocations timestamped before the first line.
    * ``other_fc``: allocations at a center that no order line references.
    """
    is_order = is_type(ORDER_CREATED)
    is_allocation = is_type(ALLOCATED)
    order_events = events.where(
        is_type(ORDER_CREATED, ALLOCATED, BACKORDERED) & col("order_id").isNotNull()
    )
    per_center = (
        Timeline.of(order_events, ["order_id"], ["event_seq"])
        .scan(created_time=aggregate_over_key(F.min, when(is_order, col("event_time"))))
        .rows.groupBy("order_id", "fc_id")
        .agg(
            count_if(is_order).alias("lines"),
            count_if(~is_order).alias("outcomes"),
            count_if(is_allocation).alias("allocations"),
            count_if(is_allocation & (col("event_time") < col("created_time"))).alias(
                "early"
            ),
        )
    )
    line_count = col("lines")
    outcome_count = col("outcomes")
    has_center = col("fc_id").isNotNull()
    per_order = per_center.groupBy("order_id").agg(
        *sum_columns("lines", "outcomes", "allocations", "early"),
        bool_or(has_center & (line_count > 0)).alias("names_center"),
        sum_if(has_center & (line_count == 0), "allocations").alias("elsewhere"),
    )
    anomalies = {
        "no_order": when(line_count == 0, outcome_count),
        "no_outcome": when(outcome_count == 0, line_count),
        "extra_allocation": when(line_count > 0, col("allocations") - line_count),
        "allocated_early": col("early"),
        "other_fc": when(col("names_center"), col("elsewhere")),
    }
    anomaly_counts = per_order.withColumns(anomalies).unpivot(
        "order_id", list(anomalies), "anomaly", "event_count"
    )
    return anomaly_counts.where(col("event_count") > 0)
