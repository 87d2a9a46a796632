"""Tests for scratch directories and merge tables stored as versioned change batches."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from stocktide.errors import InvalidArgumentError, NotPublishedError
from stocktide.parallel import run_concurrently
from stocktide.sources.merge_table import MergeTable, latest_by_key, sum_by_key
from stocktide.workspace import (
    CHECKPOINT_DIR,
    materialize,
    create_scratch_dir,
    scratch_scope,
    get_checkpoint_root,
)
from tests.support import configured, frame, rows


def changes(spark, **amounts):
    return frame(
        spark,
        [{"key": key, "amount": amount} for key, amount in amounts.items()],
        "key string, amount long",
    )


def get_input_folders(df):
    return {Path(file).parent.name for file in df.inputFiles()}


def make_high_cardinality_df(spark):
    return spark.range(5_000, numPartitions=1).selectExpr(
        "md5(string(id)) AS key", "1L AS amount"
    )


def test_keeps_latest_version_per_key_and_ignores_duplicate_commit(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), latest_by_key(["key"]))
    table.commit(0, changes(spark, a=1, b=1))
    table.commit(4_999, changes(spark, a=2))
    table.commit(10_000, changes(spark, a=None))
    table.commit(10_000, changes(spark, b=99))
    assert rows(table.read()) == [("a", None), ("b", 1)]
    assert rows(table.read(before=1)) == [("a", 1), ("b", 1)]


def test_incomplete_commit_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), sum_by_key(["key"]))
    table.commit(0, changes(spark, a=1))
    next(tmp_path.rglob("_SUCCESS")).unlink()
    with pytest.raises(NotPublishedError):
        table.read()
    table.commit(0, changes(spark, a=2))
    assert rows(table.read()) == [("a", 2)]


def test_compaction_limits_number_of_versions_read(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), sum_by_key(["key"]), compact_every=2)
    for version in range(6):
        table.commit(version, changes(spark, rising=1, cancelling=(-1) ** version))
    assert rows(table.read()) == [("rising", 6)]

    superseded = {Path(folder).name for folder in table.superseded()}
    assert len(get_input_folders(table.read())) <= 2
    assert superseded and superseded.isdisjoint(
        get_input_folders(table.read()) | get_input_folders(table.read(before=5))
    )


def test_full_compaction_runs_only_when_changes_approach_table_size(spark, tmp_path):
    table = MergeTable(
        spark,
        str(tmp_path),
        latest_by_key(["key"]),
        compact_every=2,
        purge=lambda df: df.dropna(),
    )

    def collect_short_key_rows(before=None):
        return rows(table.read(before).where("length(key) = 1"))

    table.replace(0, make_high_cardinality_df(spark).union(changes(spark, a=1, b=1)))
    for version, amounts in enumerate([{"a": None}, {"b": 2}, {"c": 3}], 1):
        table.commit(version, changes(spark, **amounts))
    assert get_input_folders(table.read()) == {"0-full", "3-since1"}
    assert (
        collect_short_key_rows(),
        collect_short_key_rows(before=3),
        collect_short_key_rows(before=2),
    ) == ([("b", 2), ("c", 3)], [("b", 2)], [("b", 1)])
    assert {Path(folder).name for folder in table.superseded()} == {
        "1-changes",
        "2-changes",
    }

    table.commit(4, make_high_cardinality_df(spark))
    assert get_input_folders(table.read()) == {"4-full"}
    assert spark.read.parquet(f"{tmp_path}/0/4-full").count() == 5_002


def test_incomplete_compaction_does_not_double_count(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), sum_by_key(["key"]), compact_every=2)
    table.replace(0, make_high_cardinality_df(spark).union(changes(spark, a=1)))
    table.commit(1, changes(spark, a=10))
    table.commit(2, changes(spark, a=100))
    (tmp_path / "0" / "2-since1" / "_SUCCESS").unlink()
    assert rows(table.read().where("key = 'a'")) == [("a", 111)]
    table.commit(3, changes(spark, a=1_000))
    assert get_input_folders(table.read()) == {"0-full", "3-since1"}
    assert rows(table.read().where("key = 'a'")) == [("a", 1_111)]


def test_scratch_scope_removes_only_its_own_directories(spark, tmp_path):
    (tmp_path / "someone else's").mkdir()
    with configured(
        spark,
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            CHECKPOINT_DIR: tmp_path,
        },
    ):
        with scratch_scope():
            assert materialize(spark.range(3), "numbers").count() == 3
            run_concurrently(spark, [lambda: create_scratch_dir(spark, "thread")])
            assert len(list(tmp_path.iterdir())) == 3
    assert [path.name for path in tmp_path.iterdir()] == ["someone else's"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(InvalidArgumentError, match=CHECKPOINT_DIR):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
