"""Generate a small test dataset with every kind of data quality issue. All data, including corrupt text, is synthetic.

The data is skewed: a third of the events share one order id, a third share one (SKU, fulfillment center) key,
and one event is heavily duplicated.
"""

import json
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from stocktide.schema import EVENT_FIELDS, QUANTITY_FIELDS, SNAPSHOT_FIELDS
from stocktide.sources.snapshot_csv import HEADER
from stocktide.sources.tables import TABLE_SCHEMAS
from tests.support import make_arrow_table

CENTER_REGIONS = {"F1": "WEST", "F2": "WEST", "F3": "EAST", "F4": "EAST"}

_EVENT_TYPE_WEIGHTS = {
    "ORDER_CREATED": 30,
    "ALLOCATED": 28,
    "STOCK_UPDATE": 16,
    "BACKORDERED": 14,
    "INVENTORY_ADJUSTMENT": 8,
}
_SKUS = (
    "SKU-1",
    "SKU-2",
    "SKU-3",
    "sku-1",
    "SKU-ÖL",
    "SKU_%",
    " SKU-1",
    "\U0001f4e6",
    "\uff21",
)
_INVALID_TIMESTAMPS = (
    "",
    "soon",
    "04/03/2025 9.15",
    "2025-02-30T10:00:00Z",
    "2025-03-01T25:00:00Z",
    "2025",
    "10:15",
)
_NOTES = (
    "CYCLE_COUNT",
    'said "twelve", not 2',
    "two\nlines",
    "C:\\bins\\7",
    " padded ",
    "a,b",
)
_TIME_ZONES = (
    UTC,
    UTC,
    UTC,
    timezone(timedelta(hours=5, minutes=30)),
    timezone(timedelta(hours=-8)),
)

# Events cluster around these timestamps: the reporting period boundaries, the restart, the training cutoff, and
# the daylight saving transition in the test session's time zone.
_PEAK_TIMES = [
    datetime(2025, month, day, hour, tzinfo=UTC)
    for month, day, hour in (
        (2, 24, 0),
        (2, 24, 12),
        (3, 3, 0),
        (3, 3, 12),
        (3, 7, 0),
        (3, 9, 10),
        (3, 10, 0),
    )
]


def _format_timestamp(rng: Random, timestamp: datetime) -> str:
    if rng.random() < 0.04:
        return rng.choice(
            (*_INVALID_TIMESTAMPS, "1970-01-01T00:00:00Z", "1969-12-31T23:59:59.5Z")
        )
    if rng.random() < 0.1:
        return timestamp.replace(tzinfo=None).isoformat(sep=" ")
    return (
        timestamp.astimezone(rng.choice(_TIME_ZONES)).isoformat().replace("+00:00", "Z")
    )


def _generate_event(rng: Random) -> tuple[datetime, dict]:
    order_number = rng.randrange(150)
    offset_seconds = rng.choice(
        (
            0,
            600,
            rng.randrange(-20, 20) * 60,
            rng.randrange(-7_200_000, 7_200_000) / 1000,
        )
    )
    event_time = _PEAK_TIMES[order_number % len(_PEAK_TIMES)] + timedelta(
        seconds=offset_seconds
    )
    sku_id = _SKUS[order_number % len(_SKUS)]
    fc_id = rng.choice((*CENTER_REGIONS, "F9"))
    if rng.random() < 1 / 3:
        sku_id, fc_id = "SKU-1", "F1"
    available_qty = rng.choice((0, 0, -2, 3, 8, 20, 40))
    allocated_qty = rng.choice((0, 0, 1, 6, 12))
    event = {
        "event_type": rng.choices(
            [*_EVENT_TYPE_WEIGHTS, "allocated"], [*_EVENT_TYPE_WEIGHTS.values(), 1]
        )[0],
        "event_ts": _format_timestamp(rng, event_time),
        "sku_id": sku_id,
        "fc_id": fc_id,
        "region": CENTER_REGIONS.get(fc_id, "NORTH") if rng.random() < 0.95 else "west",
        "order_id": "SHARED" if rng.random() < 1 / 3 else f"O{order_number}",
        "qty": rng.choice((1, 1, 2, 3, 5, 9, 0, -1, -4)),
        "available_qty": available_qty,
        "allocated_qty": allocated_qty,
        "atp_qty": max(available_qty - allocated_qty, 0),
        "inventory_snapshot_id": rng.choice((None, "S1", " ", *_NOTES)),
        "reason": rng.choice((None, None, *_NOTES)),
    }
    for name in EVENT_FIELDS:
        if rng.random() < 0.04:
            event[name] = rng.choice(
                (None, 2**31 - 1, -(2**31)) if name in QUANTITY_FIELDS else (None, "")
            )
    return event_time, event


def _generate_arrivals(rng: Random, num_events: int) -> list[tuple[datetime, dict]]:
    """Generate (arrival time, event) pairs, sorted by arrival time."""
    events = [_generate_event(rng) for _ in range(num_events)]
    events += rng.sample(events, num_events // 20) + events[:1] * (num_events // 20)
    delays = rng.choices((-120, 2, 901, 200_000), (1, 16, 2, 1), k=len(events))
    arrivals = (
        (event_time + timedelta(seconds=delay), event)
        for (event_time, event), delay in zip(events, delays)
    )
    return sorted(arrivals, key=lambda arrival: arrival[0])


def _serialize_json(rng: Random, event: dict) -> str:
    text = json.dumps(event, ensure_ascii=rng.random() < 0.5)
    if rng.random() < 0.85:
        return text
    return rng.choice(
        (
            json.dumps(
                {
                    name: value
                    for name, value in reversed(event.items())
                    if value is not None
                }
            ),
            json.dumps({**event, "meta": {"order_id": "inner", "tags": [1, {}]}}),
            json.dumps(
                {
                    **event,
                    rng.choice(QUANTITY_FIELDS): rng.choice(
                        ("7", 1.5, True, 3_000_000_000)
                    ),
                }
            ),
            json.dumps({**event, "order_id": 12}),
            text.replace("STOCK_UPDATE", "STOCK\\u005fUPDATE").replace(
                "BACKORDERED", "\\u0042ACKORDERED"
            ),
            *(
                f"  {text} ",
                text[:-9],
                text + text,
                f"[{text}]",
                "{}",
                "",
                "   ",
                "plain text",
                "null",
            ),
        )
    )


def _serialize_csv(rng: Random, event: dict) -> str:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value).replace("\n", " ")
        return (
            '"{}"'.format(text.replace('"', '""'))
            if "," in text or '"' in text
            else text
        )

    line = ",".join(format_field(event[name]) for name in SNAPSHOT_FIELDS)
    prefix = line.rpartition(",")[0]
    if rng.random() < 0.2:
        line = rng.choice(
            (
                "",
                HEADER,
                prefix,
                f"{line},9",
                f"{prefix},n/a",
                f"{prefix},+4",
                f'"{prefix}',
            )
        )
    return line + rng.choice(("\r", "\r", ""))


def _lines(texts: list[str]) -> list[dict]:
    return [
        {"line_id": 3 * n, "file_name": f"part {n // 100}.txt", "line_text": text}
        for n, text in enumerate(texts)
    ]


def _make_message(rng: Random, index: int, sent_at: datetime, event: dict) -> dict:
    payload = _serialize_json(rng, event).encode()
    return {
        "msg_partition": index % 3,
        "msg_offset": index // 3 + index // 200,
        "msg_time": sent_at,
        "msg_key": None if event["order_id"] is None else event["order_id"].encode(),
        "msg_value": (
            payload
            if rng.random() < 0.98
            else rng.choice((None, b"\xff\xfe" + payload))
        ),
    }


def _make_views() -> list[dict]:
    end_time = _PEAK_TIMES[-1]
    views = [
        {"as_of": end_time, "lookback_minutes": 15},
        {"as_of": end_time, "lookback_minutes": 15},
        {"as_of": end_time, "lookback_minutes": 43_200},
        {"as_of": end_time, "lookback_minutes": 10_080, "sku_search": "öl"},
        {"as_of": end_time, "lookback_minutes": 10_080, "sku_search": "_%"},
        {"as_of": end_time, "lookback_minutes": 0},
        {
            "as_of": _PEAK_TIMES[4] + timedelta(minutes=10),
            "lookback_minutes": 10,
            "fc_id": "F1",
        },
        {
            "as_of": _PEAK_TIMES[3],
            "lookback_minutes": 2_000,
            "region": "EAST",
            "sku_search": "",
        },
        {"as_of": datetime(2024, 1, 1, tzinfo=UTC), "lookback_minutes": 60},
    ]
    return [{"view_id": view_id, **view} for view_id, view in enumerate(views)]


def write_tables(output_dir: Path, events: int, seed: int = 1) -> str:
    """Write all tables as Parquet and return the directory. Each fact table is built from about ``events`` events."""
    rng = Random(seed)

    def generate_feed() -> list[tuple[datetime, dict]]:
        return _generate_arrivals(rng, events)

    tables = {
        "inventory_events": [
            {"event_seq": 7 * n, **event}
            for n, (_, event) in enumerate(generate_feed())
        ],
        "inventory_snapshots": [event for _, event in generate_feed()[::4]],
        "event_lines": _lines(
            [_serialize_json(rng, event) for _, event in generate_feed()]
        ),
        "snapshot_lines": _lines(
            [_serialize_csv(rng, event) for _, event in generate_feed()]
        ),
        "topic_messages": [
            _make_message(rng, index, *arrival)
            for index, arrival in enumerate(generate_feed())
        ],
        "fulfillment_centers": [
            {"fc_id": fc_id, "region": region}
            for fc_id, region in CENTER_REGIONS.items()
        ],
        "dashboard_views": _make_views(),
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
