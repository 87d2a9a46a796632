"""Tests for replaying events to a topic and reading them back. The malformed lines are synthetic test data."""

import json

import pytest

from stocktide.errors import BadLineError, InvalidArgumentError
from stocktide.jobs.replay import replay_files, replay_log
from stocktide.operators.messages import cast_messages_to_string
from stocktide.sources.topic import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)
from tests.support import at, event, make_event_log, frame, collect_in_order, rows

VALID_JSON_LINES = [
    '{"order_id": "O1", "qty": "7", "x": [null]}',
    '{"order_id": ""}',
    "{}",
    '{"order_id": "O1"}',
]


@pytest.fixture
def files(tmp_path):
    path = tmp_path / "events.jsonl"
    path.write_text(
        "\n".join(
            [
                VALID_JSON_LINES[0],
                "",
                f" {VALID_JSON_LINES[1]}\r",
                "cut sho",
                *VALID_JSON_LINES[2:],
            ]
        )
    )
    return str(path)


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


def sent(spark, topic):
    return [
        (key, value)
        for _, key, value in rows(
            cast_messages_to_string(topic.read(spark)),
            "msg_offset",
            "msg_key",
            "msg_value",
        )
    ]


def test_replay_sends_valid_lines_unchanged_and_counts_malformed_lines(
    spark, files, topic
):
    assert replay_files(spark, files, topic) == (4, 1)
    assert sent(spark, topic) == list(zip(["O1", None, None, "O1"], VALID_JSON_LINES))


def test_max_events_counts_only_sent_lines(spark, files, topic):
    assert replay_files(spark, files, topic, key_field="qty", max_events=3).sent == 3
    assert sent(spark, topic) == list(zip(["7", None, None], VALID_JSON_LINES))


def test_strict_mode_sends_nothing_on_malformed_line_within_max_events(
    spark, files, topic, tmp_path
):
    with pytest.raises(BadLineError, match="Line 4 .*events.jsonl"):
        replay_files(spark, files, topic, strict=True)
    assert not (tmp_path / "topic").exists()
    assert replay_files(spark, files, topic, max_events=2, strict=True) == (2, 0)


def test_second_replay_appends_and_preserves_key_partitioning(spark, files, topic):
    for _ in range(2):
        replay_files(spark, files, topic)
    assert [value for _, value in sent(spark, topic)] == VALID_JSON_LINES * 2
    assert (
        len(set(rows(topic.read(spark).where("msg_key IS NOT NULL"), "msg_partition")))
        == 1
    )


@pytest.mark.parametrize(
    ("cap", "quantities"), [(0, [3, 2, 1]), (2, [3, 2]), (9, [3, 2, 1])]
)
def test_replay_log_applies_max_events_in_log_order(spark, topic, cap, quantities):
    replay_log(
        make_event_log(
            spark, [event("ORDER_CREATED", qty, qty=qty) for qty in (3, 2, 1)]
        ),
        topic,
        max_events=cap,
    )
    assert [json.loads(value)["qty"] for _, value in sent(spark, topic)] == quantities


def test_replay_log_rejects_negative_max_events(spark, topic):
    with pytest.raises(InvalidArgumentError):
        replay_log(make_event_log(spark, []), topic, max_events=-1)


def test_kafka_options():
    topic = KafkaTopic("one:9092,two:9092", "stock", messages_per_batch=500)
    assert topic.read_options(from_latest=True) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "stock",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }
    assert topic.read_options(from_latest=False)["startingOffsets"] == "earliest"
    assert (
        topic.write_options().items() >= {"topic": "stock", "kafka.acks": "all"}.items()
    )
    custom_client_topic = KafkaTopic(
        "one:9092", "stock", client={"client.id": "replay", "linger.ms": "50"}
    )
    assert (
        custom_client_topic.write_options().items()
        >= {"kafka.client.id": "replay", "kafka.linger.ms": "50"}.items()
    )


def test_kafka_records_map_to_messages_and_back(spark):
    records = [
        {
            "key": b"k",
            "value": b"%d" % n,
            "partition": 2,
            "offset": n,
            "timestamp": at(n),
        }
        for n in (9, 8)
    ]
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    messages_df = from_kafka_records(frame(spark, records, schema))
    assert rows(messages_df) == [(2, 8, at(8), b"k", b"8"), (2, 9, at(9), b"k", b"9")]
    assert collect_in_order(
        to_kafka_records(messages_df.coalesce(1), "msg_offset")
    ) == [(b"k", b"8"), (b"k", b"9")]
    key_partitioned_df = to_kafka_records(
        messages_df.repartitionByRange(2, -messages_df.msg_offset),
        "msg_offset",
        gather_keys=True,
    )
    assert collect_in_order(key_partitioned_df) == [(b"k", b"8"), (b"k", b"9")]
