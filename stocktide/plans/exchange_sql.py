"""DuckDB reference queries for ingesting and exporting files and messages."""

from stocktide.plans.sql_fragments import FIELDS, DECODED_LINES, EVENT_LOG, MESSAGES
from stocktide.schema import EVENT_FIELDS, SNAPSHOT_FIELDS, STOCK_FIELDS

_EVENT_JSON = "json_object({})::VARCHAR".format(
    ", ".join(f"'{name}', {name}" for name in EVENT_FIELDS)
)
_SNAPSHOT_TEXTS = ", ".join(
    f"nullif({name}, '') AS {name}"
    for name in SNAPSHOT_FIELDS
    if name not in STOCK_FIELDS
)

_CSV_RECORD = ",".join(['("(?:[^"]|"")*"|[^",][^,]*|)'] * len(SNAPSHOT_FIELDS))
_CSV_UNQUOTED = ", ".join(
    f"""CASE WHEN f.{name} LIKE '"%' THEN replace(f.{name}[2:-2], '""', '"') ELSE f.{name} END AS {name}"""
    for name in SNAPSHOT_FIELDS
)
_CSV_QUANTITIES = ", ".join(
    f"try_cast({name} AS INTEGER) AS {name}" for name in STOCK_FIELDS
)
_CSV_QUANTITIES_VALID = " AND ".join(
    f"({name} = '' OR regexp_full_match({name}, '[+-]?[0-9]+') AND try_cast({name} AS INTEGER) IS NOT NULL)"
    for name in STOCK_FIELDS
)


def _encode_messages_sql(key_col: str) -> str:
    return f"SELECT event_seq, nullif({key_col}, '') AS msg_key, {_EVENT_JSON} AS msg_value FROM inventory_events"


EVENT_TIME_COLUMNS = f"SELECT * FROM {EVENT_LOG}"
JSONL_SCAN = f"SELECT {FIELDS}, event_time, event_date FROM {DECODED_LINES}"
EVENT_JSONL_EXPORT = f"SELECT {FIELDS}, 12 AS member_count FROM inventory_events"

SNAPSHOT_EXTRACT = f"""
    SELECT {", ".join(SNAPSHOT_FIELDS)} FROM inventory_events
    WHERE event_type = 'STOCK_UPDATE' AND inventory_snapshot_id <> ''"""

SNAPSHOT_CSV_EXPORT = f"SELECT * REPLACE ({_SNAPSHOT_TEXTS}) FROM ({SNAPSHOT_EXTRACT})"

SNAPSHOT_CSV_LOAD = rf"""
    WITH records AS (SELECT regexp_replace(line_text, '\r$', '') AS record FROM snapshot_lines),
    split AS (
        SELECT regexp_extract(record, '^{_CSV_RECORD}$', {list(SNAPSHOT_FIELDS)}) AS f
        FROM records WHERE regexp_full_match(record, '{_CSV_RECORD}')),
    unquoted AS (SELECT {_CSV_UNQUOTED} FROM split)
    SELECT {_SNAPSHOT_TEXTS}, {_CSV_QUANTITIES} FROM unquoted WHERE {_CSV_QUANTITIES_VALID}"""

MESSAGE_DECODE = f"SELECT msg_partition, msg_offset, {FIELDS}, event_time, event_date FROM {MESSAGES}"
MESSAGE_ENCODE = _encode_messages_sql("order_id")
MESSAGE_ENCODE_BY_SKU = _encode_messages_sql("sku_id")
FIRST_EVENTS = f"{MESSAGE_ENCODE} ORDER BY event_seq LIMIT 2000"

EVENT_REPLAY_PUBLISH = f"""
    SELECT line_id, nullif(order_id, '') AS msg_key, trim(object, ' ' || chr(9)) AS msg_value
    FROM {DECODED_LINES} WHERE object IS NOT NULL"""
