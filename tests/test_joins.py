"""Tests for skew-handling joins and the broadcast size check."""

import pytest
from pyspark.sql.functions import col, least, lit, spark_partition_id

from stocktide.operators.joins import (
    find_skewed_keys,
    frozen_lookup,
    join_null_safe,
    lookup_table,
    tiled_left_join,
)
from stocktide.settings import BROADCAST_ROWS, TILE_ROWS
from tests.support import configured, frame, get_physical_plan, rows

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def make_join_input(spark, value_col, keys):
    records = [
        {"key": key, "id": row_id, value_col: row_id % 7}
        for row_id, key in enumerate(keys)
    ]
    return frame(spark, records, f"key string, id long, {value_col} int")


def test_tiled_left_join_matches_standard_left_join(spark, any_task_size):
    left_df = make_join_input(
        spark,
        "a",
        ["both"] * 12 + ["left only"] * 9 + ["wide", "pair", "lonely"] + [None] * 5,
    )
    right_df = make_join_input(
        spark,
        "b",
        ["both"] * 10 + ["right only"] * 9 + ["wide"] * 8 + ["pair"] + [None] * 5,
    )
    assert rows(tiled_left_join(left_df, right_df, "key", "id")) == rows(
        left_df.join(right_df, "key", "left").drop("id")
    )


@pytest.mark.parametrize(("key", "matches"), [("one", 600 * 600), (None, 600)])
def test_tiled_left_join_spreads_skewed_or_null_key_across_partitions(
    spark, key, matches
):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with configured(
        spark, {TILE_ROWS.key: 50, **NO_AUTO_BROADCAST_CONF, **no_coalesce_conf}
    ):
        joined_df = tiled_left_join(
            make_join_input(spark, "a", [key] * 600),
            make_join_input(spark, "b", ["one"] * 600),
            "key",
            "id",
        )
        partition_sizes = [
            size
            for (size,) in rows(
                joined_df.groupBy(spark_partition_id()).count(), "count"
            )
        ]
    assert sum(partition_sizes) == matches and max(partition_sizes) < matches / 4


def test_find_skewed_keys_returns_only_frequent_keys(spark):
    keys_df = spark.range(50_000).select(least("id", lit(40_000)).alias("key"))
    assert rows(find_skewed_keys(keys_df, "key")) == [(40_000,)]
    assert find_skewed_keys(keys_df.where(col("key") < 40_000), "key") is None


@pytest.mark.parametrize("prepare", [lookup_table, frozen_lookup])
@pytest.mark.parametrize(("size", "is_broadcast"), [(10, True), (11, False)])
def test_lookup_is_broadcast_only_within_row_limit(spark, prepare, size, is_broadcast):
    with configured(spark, {BROADCAST_ROWS.key: 10, **NO_AUTO_BROADCAST_CONF}):
        joined_df = spark.range(100).join(prepare(spark.range(size)), "id")
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
        assert joined_df.count() == size


def test_null_safe_join_matches_null_keys(spark):
    joined_df = join_null_safe(
        make_join_input(spark, "a", [None, ""]),
        make_join_input(spark, "b", ["x", None]),
        ["key"],
    )
    assert rows(joined_df.drop("id")) == [(None, 0, 1)]
