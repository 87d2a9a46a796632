"""Tests that per-key window results are the same whether or not hot keys are split into slices."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from stocktide.operators.timeline import (
    IS_HOT_KEY_COL,
    SLICE_COL,
    Timeline,
    preceding_max,
    last_non_null,
    next_value,
    aggregate_over_key,
    running_sum,
)
from stocktide.settings import SLICE_ROWS
from tests.support import assert_rows_equal, configured, frame, rows

SCHEMA = "key string, place int, value int"


@pytest.fixture(scope="module")
def points():
    rng = Random(3)
    keys = rng.choices(["heavy", None, *"abcdef"], [10, 6, 1, 1, 1, 1, 1, 1], k=300)
    values = rng.choices([None, None, None, None, -5, 1, 2**31 - 1], k=len(keys))
    return [
        {"key": key, "place": position, "value": value}
        for position, (key, value) in enumerate(zip(keys, values))
    ]


def expected_measures(point, points):
    same_key_points = [other for other in points if other["key"] == point["key"]]
    non_null_entries = [
        (other["place"], other["value"])
        for other in same_key_points
        if other["value"] is not None
    ]
    preceding_values = [
        value for position, value in non_null_entries if position < point["place"]
    ]
    values_through_current = [
        value for position, value in non_null_entries if position <= point["place"]
    ]
    following_positions = [
        other["place"] for other in same_key_points if other["place"] > point["place"]
    ]
    return (
        sum(values_through_current),
        max(preceding_values, default=None),
        values_through_current[-1] if values_through_current else None,
        preceding_values[-1] if preceding_values else None,
        min(following_positions, default=None),
        min((value for _, value in non_null_entries), default=None),
    )


def test_measures_match_reference_implementation(spark, any_task_size, points):
    result = Timeline.of(frame(spark, points, SCHEMA), ["key"], ["place"]).scan(
        total=running_sum("value"),
        greatest=preceding_max("value"),
        last=last_non_null("value"),
        previous=last_non_null("value", before=True),
        following=next_value("place"),
        least=aggregate_over_key(F.min, "value"),
    )
    assert_rows_equal(
        rows(result.rows),
        [(*point.values(), *expected_measures(point, points)) for point in points],
    )


def test_values_propagate_across_slices_emptied_by_filter(spark, any_task_size, points):
    filtered_timeline = Timeline.of(
        frame(spark, points, SCHEMA), ["key"], ["place"]
    ).where(col("place") % 50 == 0)
    filtered_points = points[::50]
    expected = [
        (*point.values(), expected_measures(point, filtered_points)[4])
        for point in filtered_points
    ]
    assert_rows_equal(
        rows(filtered_timeline.scan(following=next_value("place")).rows), expected
    )


def test_uniformly_distributed_keys_are_not_sliced(spark):
    uniform_df = spark.range(60_000).withColumn("key", col("id") % 500)
    with configured(spark, {SLICE_ROWS.key: 200}):
        assert not Timeline.of(uniform_df, ["key"], ["id"]).sliced


def test_hot_key_is_split_into_balanced_slices(spark):
    skewed_df = spark.range(60_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id") % 500)
    )
    with configured(spark, {SLICE_ROWS.key: 200}):
        timeline = Timeline.of(skewed_df, ["key"], ["id"])
    slice_sizes = rows(
        timeline.frame.where(IS_HOT_KEY_COL).groupBy("key", SLICE_COL).count(),
        "key",
        "count",
    )
    assert {key for key, _ in slice_sizes} == {-1}
    assert max(size for _, size in slice_sizes) < 60_000 / 16
