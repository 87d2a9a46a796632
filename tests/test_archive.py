"""Tests for the raw archive: streaming ingestion, compaction and daily metrics."""

import math
from datetime import date

import pytest

from stocktide.errors import InvalidArgumentError
from stocktide.jobs.compaction import compact_archive
from stocktide.plans.archive import archive_compaction
from stocktide.plans.archive_sql import LOG_TOTALS_PER_PARTITION
from stocktide.settings import TASK_ROWS
from stocktide.sources.archive import append_to_archive, read_archive
from stocktide.streaming.archiving import DailyMetrics, archive_topic
from tests.support import (
    TopicProducer,
    assert_matches_sql,
    configured,
    event,
    make_event_log,
    delete_last_commit,
    recorded_events,
    rows,
    get_task_metrics,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture
def sender(spark, tmp_path):
    return TopicProducer(spark, tmp_path / "topic")


@pytest.fixture
def archived_quantities(spark, sender, tmp_path):
    """Provide a function that runs the archiving job until it catches up and returns every archived ``qty``."""

    def run_archive_job(from_latest=False):
        archive_dir = str(tmp_path / "archive")
        archive_topic(
            spark, sender.topic, archive_dir, str(tmp_path / "checkpoint"), from_latest
        ).awaitTermination()
        return [qty for (qty,) in rows(read_archive(spark, archive_dir), "qty")]

    return run_archive_job


def make_backorder(seconds, qty):
    return event("BACKORDERED", seconds, qty=qty)


def list_data_files(directory):
    return set(directory.rglob("*.parquet"))


def test_late_and_invalid_timestamp_events_are_archived_by_date_and_type(
    sender, archived_quantities, tmp_path
):
    sender.send(make_backorder(3 * SECONDS_PER_DAY, 1))
    assert archived_quantities() == [1]
    sender.send(make_backorder(0, 2), make_backorder(None, 3))
    assert archived_quantities() == [1, 2, 3]
    assert archived_quantities() == [1, 2, 3]
    assert list_data_files(
        tmp_path / "archive/raw_events/event_date=2025-03-01/event_type=BACKORDERED"
    )


@pytest.mark.parametrize("files_were_listed", [True, False])
def test_replaying_uncommitted_batch_does_not_duplicate_rows(
    sender, archived_quantities, tmp_path, files_were_listed
):
    for qty in (1, 2):
        sender.send(make_backorder(0, qty))
        archived_quantities()
    delete_last_commit(tmp_path / "checkpoint")
    if not files_were_listed:
        for metadata_file in (tmp_path / "archive/raw_events/_spark_metadata").glob(
            "*1*"
        ):
            metadata_file.unlink()
    assert archived_quantities() == [1, 2]


def test_from_latest_skips_backlog_only_on_first_run(sender, archived_quantities):
    sender.send(make_backorder(0, 1))
    assert archived_quantities(from_latest=True) == []
    sender.send(make_backorder(0, 2))
    assert archived_quantities(from_latest=True) == [2]


def test_from_latest_on_empty_topic_does_not_skip_later_events(
    sender, archived_quantities
):
    assert archived_quantities(from_latest=True) == []
    sender.send(make_backorder(0, 1))
    assert archived_quantities(from_latest=True) == [1]


def test_daily_metrics_overwrite_only_partitions_with_new_events(
    spark, sender, archived_quantities, tmp_path
):
    daily_metrics = DailyMetrics(
        spark, str(tmp_path / "daily"), str(tmp_path / "archive")
    )

    def ingest_and_refresh(*events):
        sender.send(*events)
        archived_quantities()
        daily_metrics.refresh()
        return list_data_files(tmp_path / "daily")

    first_files = ingest_and_refresh(
        make_backorder(0, 1), make_backorder(SECONDS_PER_DAY, 2)
    )
    second_files = ingest_and_refresh(make_backorder(1, 4), make_backorder(None, 8))
    assert {file.parent.name for file in first_files & second_files} == {
        "event_date=2025-03-02"
    }
    assert ingest_and_refresh() == second_files
    assert rows(daily_metrics.read(), "event_date", "backordered_qty") == [
        (date(2025, 3, 1), 5),
        (date(2025, 3, 2), 2),
    ]


def test_compaction_preserves_rows_and_rewrites_only_stale_partitions(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")
    target_dir = tmp_path / "compacted"

    def append_and_compact(*batches):
        for batch in batches:
            append_to_archive(make_event_log(spark, batch), archive_dir)
        compact_archive(spark, archive_dir, str(target_dir))
        assert rows(read_archive(spark, str(target_dir))) == rows(
            read_archive(spark, archive_dir)
        )
        return {
            file.parent.parent.name.partition("=")[2]: file
            for file in list_data_files(target_dir)
        }

    first_files = append_and_compact(
        *[
            [
                make_backorder(0, 1),
                make_backorder(SECONDS_PER_DAY, 2),
                make_backorder(None, 3),
            ]
        ]
        * 3
    )
    assert len(list_data_files(target_dir)) == 3
    second_files = append_and_compact(
        [make_backorder(SECONDS_PER_DAY, 4), make_backorder(None, 5)]
    )
    assert [day for day in first_files if first_files[day] == second_files[day]] == [
        "2025-03-01"
    ]
    assert append_and_compact() == second_files
    # Simulate the last compaction being interrupted before this file was committed.
    second_files["2025-03-02"].unlink()
    assert append_and_compact().keys() == second_files.keys()


@pytest.mark.parametrize("late_events", [1, 3])
def test_compaction_preserves_rows_after_source_files_are_deleted(
    spark, tmp_path, late_events
):
    archive_dir = str(tmp_path / "archive")
    target_dir = str(tmp_path / "compacted")
    append_to_archive(make_event_log(spark, [make_backorder(0, 1)] * 2), archive_dir)
    compact_archive(spark, archive_dir, target_dir)
    for file in list_data_files(tmp_path / "archive"):
        file.unlink()
    append_to_archive(
        make_event_log(spark, [make_backorder(0, 2)] * late_events), archive_dir
    )
    for _ in range(2):
        compact_archive(spark, archive_dir, target_dir)
        assert (
            rows(read_archive(spark, target_dir), "qty")
            == [(1,)] * 2 + [(2,)] * late_events
        )


def test_watermark_delay_is_fifteen_minutes(spark, sender, tmp_path):
    for _ in range(2):
        sender.send(make_backorder(0, 1))
        query = archive_topic(
            spark,
            sender.topic,
            str(tmp_path / "archive"),
            str(tmp_path / "checkpoint"),
            False,
        )
        query.awaitTermination()
    assert query.lastProgress["eventTime"]["watermark"] == "2025-03-01T09:45:00.000Z"


def test_compaction_splits_duplicate_events_across_files(spark, tmp_path):
    append_to_archive(
        make_event_log(spark, [make_backorder(0, 1)] * 600), str(tmp_path / "archive")
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        compact_archive(
            spark,
            str(tmp_path / "archive"),
            str(tmp_path / "compacted"),
            rows_per_file=100,
        )
    assert 1 < len(list_data_files(tmp_path / "compacted")) <= 6


def test_compaction_does_not_buffer_large_partition_in_memory(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")
    target_dir = tmp_path / "compacted"
    events = [
        *(make_backorder(0, qty) for qty in range(3_000)),
        *(make_backorder(day * SECONDS_PER_DAY, 1) for day in range(1, 81)),
    ]
    append_to_archive(make_event_log(spark, events), archive_dir)
    with configured(spark, {TASK_ROWS.key: 1_000}), recorded_events(
        spark, tmp_path / "events", "TaskEnd"
    ) as tasks:
        compact_archive(spark, archive_dir, str(target_dir))
    records_written = get_task_metrics(tasks, "Output Metrics", "Records Written")
    assert max(
        zip(
            records_written,
            (task["Task Metrics"]["Peak Execution Memory"] for task in tasks),
        )
    ) == (3_000, 0)
    assert len(list_data_files(target_dir)) == 81
    assert rows(read_archive(spark, str(target_dir))) == rows(
        read_archive(spark, archive_dir)
    )


def test_compaction_rejects_target_inside_source_archive(spark, tmp_path):
    with pytest.raises(InvalidArgumentError):
        compact_archive(spark, str(tmp_path), f"{tmp_path.as_uri()}/raw_events/inner")


def test_compaction_preserves_totals_and_limits_file_count(spark, messy_dir):
    result_df = archive_compaction(spark, messy_dir)
    assert_matches_sql(
        result_df.drop("file_count"), messy_dir, LOG_TOTALS_PER_PARTITION
    )
    assert all(
        1 <= file_count <= math.ceil(event_count / 100_000)
        for file_count, event_count in rows(result_df, "file_count", "event_count")
    )
