"""Tests for timestamp and ratio column expressions."""

from datetime import UTC, date, datetime

from stocktide.functions.ratios import percentage, rounded_percentage, rounded_ratio
from stocktide.functions.times import (
    format_time_of_day,
    parse_time,
    period_start,
    seconds_between,
    utc_date,
)
from tests.support import at, frame, collect_in_order


def parsed(spark, texts):
    return frame(spark, [{"text": text} for text in texts], "text string").withColumn(
        "time", parse_time("text")
    )


def test_timestamps_parse_as_utc_unless_offset_is_given(spark):
    expected = {
        "2025-03-01T10:00:00Z": at(0),
        "2025-03-01 10:00:00": at(0),
        "2025-03-01T15:30:00+05:30": at(0),
        "2025-03-01 02:00:00-08:00": at(0),
        "2025-03-01T15:30:00+0530": at(0),
        "2025-03-01T11:00:00+01": at(0),
        "2025-03-01T10:00:00.25": at(0.25),
        "2025-03-01T10:00:00.123456789Z": at(0.123456),
        # This local time does not exist in the session time zone (DST gap).
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
    }
    assert dict(collect_in_order(parsed(spark, expected))) == expected


def test_invalid_timestamps_parse_to_null(spark):
    texts = [
        None,
        "",
        "soon",
        "2025",
        "10:15",
        "2025-03-01",
        "2025-02-30T10:00:00Z",
        "2025-03-01T25:00:00Z",
    ]
    texts += [
        "04/03/2025 9.15",
        " 2025-03-01T10:00:00Z",
        "2025-03-01T10:00:00Z\n",
        "2025-03-01T10:00:00 PST",
    ]
    assert dict(collect_in_order(parsed(spark, texts))) == dict.fromkeys(texts)


def test_date_period_start_and_time_of_day_ignore_session_time_zone(spark):
    times_df = parsed(spark, ["2025-03-01T00:04:59.9Z", "1969-12-31T23:59:59.5Z"])
    assert collect_in_order(
        times_df.select(
            utc_date("time"), period_start("time", 300), format_time_of_day("time")
        )
    ) == [
        (date(2025, 3, 1), datetime(2025, 3, 1, tzinfo=UTC), "00:04:59"),
        (date(1969, 12, 31), datetime(1969, 12, 31, 23, 55, tzinfo=UTC), "23:59:59"),
    ]


def test_seconds_between_truncates_timestamps_before_subtracting(spark):
    times_df = frame(
        spark, [{"start": at(0.9), "end": at(601)}], "start timestamp, end timestamp"
    )
    assert collect_in_order(times_df.select(seconds_between("start", "end"))) == [
        (601,)
    ]


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    cases = {
        (1005, 1000): 1.01,
        (-1005, 1000): -1.01,
        (1004, 1000): 1.0,
        (2**62, 2**61): 2.0,
        (5, 0): None,
    }
    operands_df = frame(
        spark,
        [{"top": numerator, "bottom": denominator} for numerator, denominator in cases],
        "top long, bottom long",
    )
    assert [
        ratio
        for (ratio,) in collect_in_order(
            operands_df.select(rounded_ratio("top", "bottom"))
        )
    ] == list(cases.values())


def test_percentage_is_null_for_zero_denominator(spark):
    counts_df = frame(
        spark,
        [{"part": 2, "whole": 3}, {"part": 0, "whole": 0}],
        "part long, whole long",
    )
    rates_df = counts_df.select(
        percentage("part", "whole"), rounded_percentage("part", "whole")
    )
    assert collect_in_order(rates_df) == [(200 / 3, 66.67), (None, None)]
