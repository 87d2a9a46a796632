"""Tests for reading and writing JSON Lines, CSV and messages. The malformed lines are synthetic test data."""

import json

import pytest

from stocktide.jobs.intake import load_event_lines, load_snapshot_lines
from stocktide.operators.events import snapshots
from stocktide.operators.messages import decode_messages, encode_events
from stocktide.schema import EVENT_FIELDS
from stocktide.sources.jsonl import decode_lines, read_jsonl, write_jsonl
from stocktide.sources.snapshot_csv import HEADER, read_snapshot_csv, write_snapshot_csv
from stocktide.sources.tables import LINE_SCHEMA, read_events
from stocktide.sources.text import read_numbered_lines
from tests.support import (
    at,
    make_centers_df,
    configured,
    event,
    make_event_log,
    frame,
    rows,
)


def lines(spark, texts):
    records = [
        {"line_id": n, "file_name": "f", "line_text": text}
        for n, text in enumerate(texts)
    ]
    return frame(spark, records, LINE_SCHEMA)


def test_type_mismatch_yields_null_field_and_malformed_line_yields_all_nulls(spark):
    expected = {
        '{"qty": 7, "sku_id": "A", "other": {"qty": 1}}': ("A", 7),
        ' {"sku_id": "", "QTY": 7}\r': ("", None),
        '{"qty": "7", "sku_id": 12}': ("12", None),
        '{"qty": 1.5, "sku_id": "\\u00d6L"}': ("ÖL", None),
        '{"qty": true, "sku_id": "A"}': ("A", None),
        '{"qty": 3000000000, "sku_id": "A"}': ("A", None),
        '{"qty": {"sku_id": "inner"}, "sku_id": "A"}': ("A", None),
        '{"sku_id": "A", "qty": 7': (None, None),
        '{"sku_id": "A"} and more': (None, None),
        '{"sku_id": "A"}{"sku_id": "B"}': (None, None),
        '{"sku_id": "A"},{"sku_id": "B"}': (None, None),
        '[{"sku_id": "A"}]': (None, None),
        '{"sku_id":"A"}],"x":[': (None, None),
        '{"sku_id":"A"}],"closed":true} junk': (None, None),
        '{"sku_id":"A"},{}],"x":[0': (None, None),
        '{"sku_id": 12345678.5}': ("12345678.5", None),
        '{"sku_id" : 1.50, "qty": 2}': ("1.50", 2),
        '{"sku_id":1e3}': ("1e3", None),
        '{"sku_id": 01.5}': (None, None),
        '{"sku_id": "\\"sku_id\\": 1.50,"}': ('"sku_id": 1.50,', None),
        "{'sku_id': 'A'}": (None, None),
    }
    decoded_df = decode_lines(
        lines(spark, [*expected, "", " \t", " "]), keep=("line_text",)
    )
    assert {
        text: tuple(fields)
        for text, *fields in rows(decoded_df, "line_text", "sku_id", "qty")
    } == expected


def test_null_empty_and_non_utf8_messages_decode_to_all_nulls(spark):
    payloads = [None, b"", b'{"sku_id": "\xff", "qty": 1}']
    messages_df = frame(
        spark, [{"msg_value": payload} for payload in payloads], "msg_value binary"
    )
    assert rows(decode_messages(messages_df), *EVENT_FIELDS) == [(None,) * 12] * 3


def test_encode_decode_round_trip(spark, messy_dir):
    events_df = read_events(spark, messy_dir)
    messages_df = encode_events(events_df, keep=("event_seq",))
    assert rows(decode_messages(messages_df, keep=("event_seq",))) == rows(events_df)


@pytest.mark.parametrize(
    ("key_field", "key"),
    [
        ("order_id", " Ö1".encode()),
        ("qty", b"0"),
        ("reason", None),
        ("atp_qty", None),
        ("x", None),
    ],
)
def test_message_key_is_field_text_or_null_when_missing_or_empty(spark, key_field, key):
    events_df = make_event_log(
        spark, [event("ORDER_CREATED", 0, order_id=" Ö1", qty=0, reason="")]
    )
    assert rows(encode_events(events_df, key_field), "msg_key") == [(key,)]


def test_jsonl_export_writes_all_fields_and_overwrites_previous_output(
    spark, messy_dir, tmp_path
):
    events_df = read_events(spark, messy_dir)
    for _ in range(2):
        write_jsonl(events_df, str(tmp_path))
    output_lines = [
        line
        for file in tmp_path.glob("*.json")
        for line in file.read_bytes().splitlines()
    ]
    assert {tuple(json.loads(line)) for line in output_lines} == {EVENT_FIELDS}
    assert rows(read_jsonl(spark, str(tmp_path))) == rows(events_df.drop("event_seq"))


def test_csv_fields_are_quoted_and_round_trip(spark, tmp_path):
    snapshot_ids = ['a "b", c', "two\r\nlines", "back\\slash", " "]
    events_df = make_event_log(
        spark,
        [
            event("STOCK_UPDATE", 0, inventory_snapshot_id=text)
            for text in (*snapshot_ids, "", None)
        ],
    )
    write_snapshot_csv(snapshots(events_df).coalesce(1), str(tmp_path))
    (csv_file,) = tmp_path.glob("*.csv")
    assert csv_file.read_text().startswith(f'{HEADER}\n"a ""b"", c",')
    assert rows(
        read_snapshot_csv(spark, str(tmp_path)), "inventory_snapshot_id"
    ) == sorted((text,) for text in snapshot_ids)


def test_csv_lines_are_loaded_or_quarantined_with_reason(spark, tmp_path):
    invalid_lines = {
        '"S1,t,A,F1,WEST,1,2,3': "bad_quotes",
        "S1,t,A,F1,WEST,1,2": "wrong_field_count",
        "S1,t,A,F1,WEST,1,2,3,4": "wrong_field_count",
        "S1,t,A,F1,WEST,12.5,2,3": "bad_quantity",
        "S1,t,A,F1,WEST, 1,2,3": "bad_quantity",
        "S1,t,A,F1,WEST,2147483648,2,3": "bad_quantity",
    }
    texts = [
        f"{HEADER}\r",
        '"S,""1""",, A\\,"",WEST,+1,-2,\r',
        "",
        "\r",
        HEADER,
        *invalid_lines,
    ]
    result = load_snapshot_lines(lines(spark, texts), str(tmp_path))
    assert rows(result.loaded, *HEADER.split(",")) == [
        ('S,"1"', None, " A\\", None, "WEST", 1, -2, None)
    ]
    assert dict(rows(result.quarantined, "line_text", "status")) == invalid_lines


def test_event_lines_are_loaded_or_quarantined_with_first_validation_error(
    spark, tmp_path
):
    invalid_lines = {
        "plain text": "not_json",
        json.dumps(event("SHIPPED", None, region="")): "missing_field",
        json.dumps(event("SHIPPED", None)): "unknown_type",
        json.dumps(event("ALLOCATED", None, qty="7")): "bad_time",
        json.dumps(event("ALLOCATED", 0, qty="7", fc_id="F9")): "bad_quantity",
        json.dumps(event("ALLOCATED", 0, fc_id="f1")): "unknown_fc",
    }
    texts = [
        *invalid_lines,
        " ",
        json.dumps(event("ALLOCATED", 5, qty=None, extra=[1])),
    ]
    result = load_event_lines(
        lines(spark, texts), make_centers_df(spark, {"F1": "WEST"}), str(tmp_path)
    )
    assert rows(result.loaded, "event_type", "event_time") == [("ALLOCATED", at(5))]
    assert dict(rows(result.quarantined, "line_text", "status")) == invalid_lines


def test_line_numbers_are_consecutive_across_files_and_splits(
    spark, any_task_size, tmp_path
):
    texts = [f"line {number}" for number in range(1, 201)]
    (tmp_path / "b.txt").write_text("\n".join(texts[30:]))
    (tmp_path / "a.txt").write_text("\n".join(texts[:30]))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 128}):
        numbered_lines = rows(
            read_numbered_lines(spark, str(tmp_path)), "line_id", "line_text"
        )
    assert numbered_lines == list(enumerate(texts, 1))
