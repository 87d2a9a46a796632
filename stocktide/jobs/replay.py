"""Replay recorded events to the topic."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from stocktide.errors import BadLineError
from stocktide.operators.messages import (
    DEFAULT_KEY_FIELD,
    is_in_first_n,
    encode_events,
    encode_lines,
)
from stocktide.sources.text import read_numbered_lines
from stocktide.sources.topic import Topic
from stocktide.workspace import scratch_scope

logger = logging.getLogger(__name__)


class ReplayReport(NamedTuple):
    """Counts of messages sent and malformed lines skipped during a replay."""

    sent: int
    bad_lines: int


def replay_lines(
    lines: DataFrame,
    topic: Topic,
    key_field: str = DEFAULT_KEY_FIELD,
    max_events: int = 0,
    strict: bool = False,
) -> ReplayReport:
    """Publish each line that is a JSON object, or only the first ``max_events`` by ``line_id``.

    In ``strict`` mode, a malformed line in the replay range fails the job before anything is sent.
    """
    encoded_df = encode_lines(lines, key_field)
    is_malformed = col("msg_value").isNull()
    encoded_df = encoded_df.where(
        is_in_first_n(encoded_df.where(~is_malformed), "line_id", max_events)
    )
    if strict and (
        bad_line := encoded_df.where(is_malformed)
        .select("line_id", "file_name")
        .first()
    ):
        raise BadLineError(
            f"Line {bad_line.line_id} of the input, in {bad_line.file_name}, is no JSON object."
        )

    observation = Observation()
    observed_df = encoded_df.observe(
        observation,
        count_if(~is_malformed).alias("sent"),
        count_if(is_malformed).alias("bad_lines"),
    )
    topic.publish(observed_df.where(~is_malformed), order="line_id")
    report = ReplayReport(**observation.get)
    if report.bad_lines:
        logger.warning("Left out %d lines that are no JSON object.", report.bad_lines)
    return report


def replay_files(
    spark: SparkSession,
    input_path: str,
    topic: Topic,
    key_field: str = DEFAULT_KEY_FIELD,
    max_events: int = 0,
    strict: bool = False,
) -> ReplayReport:
    """Replay JSON Lines files in file name order using ``replay_lines``."""
    with scratch_scope():
        return replay_lines(
            read_numbered_lines(spark, input_path), topic, key_field, max_events, strict
        )


def replay_log(
    events: DataFrame,
    topic: Topic,
    key_field: str = DEFAULT_KEY_FIELD,
    max_events: int = 0,
) -> None:
    """Publish typed events, or only the first ``max_events`` in log order."""
    selected_events = events.where(is_in_first_n(events, "event_seq", max_events))
    topic.publish(
        encode_events(selected_events, key_field, keep=("event_seq",)),
        order="event_seq",
    )
