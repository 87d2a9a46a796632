"""Shared fragments for the named queries' DuckDB reference SQL.

The reference SQL favors clarity over performance: joins enumerate every pair and windows run over whole
partitions. It reads the tables in the data directory through views of the same names.
"""

from stocktide.schema import EVENT_FIELDS, QUANTITY_FIELDS

FIELDS = ", ".join(EVENT_FIELDS)

IS_STOCK_OUT = "(event_type = 'STOCK_UPDATE' AND available_qty = 0)"
IS_BACKORDER = "event_type = 'BACKORDERED'"
IS_MISMATCH = "abs(coalesce(available_qty, 0)::BIGINT - coalesce(atp_qty, 0) - coalesce(allocated_qty, 0)) > 5"
HAS_POSITION_AND_TIME = (
    "sku_id IS NOT NULL AND fc_id IS NOT NULL AND event_time IS NOT NULL"
)
IS_NON_BLANK_LINE = r"regexp_matches(line_text, '[^\s\p{Z}]')"

POSITION_WINDOW = "PARTITION BY sku_id, fc_id ORDER BY event_time, event_seq"

STOCK_OUT_COUNT = f"count(*) FILTER ({IS_STOCK_OUT}) AS stock_out_count"
BACKORDERED_QTY = (
    f"coalesce(sum(qty) FILTER ({IS_BACKORDER}), 0)::BIGINT AS backordered_qty"
)
NEGATIVE_COUNT = "count(*) FILTER (available_qty < 0) AS negative_inventory_count"
MISMATCH_COUNT = f"count(*) FILTER ({IS_MISMATCH}) AS mismatch_count"

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"


def second(timestamp: str) -> str:
    """Build SQL that converts ``timestamp`` to whole seconds since the epoch."""
    return f"floor(epoch_us({timestamp}) / 1e6)::BIGINT"


def floor_time_sql(timestamp: str, bucket_seconds: int) -> str:
    """Build SQL that floors ``timestamp`` to the start of its epoch-aligned bucket."""
    return f"make_timestamp(floor({second(timestamp)} / {bucket_seconds})::BIGINT * {bucket_seconds} * 1000000)"


def rounded_ratio_sql(numerator: str, denominator: str) -> str:
    """Build SQL that rounds a ratio of integers to two decimal places, with ties away from zero."""
    return f"sign({numerator}) * ((200 * abs({numerator}) + {denominator}) // nullif(2 * {denominator}, 0)) / 100.0"


def with_time(relation: str) -> str:
    """Build a subquery that adds ``event_time`` and ``event_date``, parsed from ``event_ts``."""
    return rf"""(
        SELECT *, event_time::DATE AS event_date FROM (
            SELECT *, make_timestamp(epoch_us(try_cast(CASE
                WHEN regexp_full_match(event_ts, '{_TIMESTAMP_PATTERN}(Z|[+-]\d\d(:?\d\d)?)') THEN event_ts
                WHEN regexp_full_match(event_ts, '{_TIMESTAMP_PATTERN}') THEN event_ts || 'Z' END AS TIMESTAMPTZ))) AS event_time
            FROM {relation}))"""


def with_json_object(relation: str, json_column: str) -> str:
    """Build a subquery that adds ``object``: the value of ``json_column`` if it is a JSON object, else null."""
    return f"""(
        SELECT *, CASE WHEN json_valid({json_column}) THEN CASE WHEN json_type({json_column}) = 'OBJECT' THEN {json_column} END END AS object
        FROM {relation})"""


def _json_field_sql(name: str) -> str:
    value = f"json_extract_string(object, '$.{name}')"
    if name not in QUANTITY_FIELDS:
        return f"{value} AS {name}"
    return f"CASE WHEN json_type(object, '$.{name}') LIKE '%BIGINT' THEN try_cast({value} AS INTEGER) END AS {name}"


def decoded(relation: str, json_column: str) -> str:
    """Build a subquery that adds the event fields parsed from ``json_column``."""
    return with_time(
        f"(SELECT *, {', '.join(map(_json_field_sql, EVENT_FIELDS))} FROM {with_json_object(relation, json_column)})"
    )


def pairs(events: str) -> str:
    """Build a left join of order lines to their order's allocations, with ``allocated_time``, ``lag`` and ``success``."""
    return f"""(
        WITH source AS MATERIALIZED (FROM {events})
        SELECT line.*, allocation.event_time AS allocated_time, allocation.order_id IS NOT NULL AS matched,
               {second("allocation.event_time")} - {second("line.event_time")} AS lag,
               coalesce(lag BETWEEN 0 AND 600, false) AS success
        FROM (FROM source WHERE event_type = 'ORDER_CREATED') line
        LEFT JOIN (FROM source WHERE event_type = 'ALLOCATED') allocation ON line.order_id = allocation.order_id)"""


def percentile_sql(column: str, percent: int) -> str:
    """Build a nearest-rank percentile aggregate: the non-null value at rank ``ceil(n * percent / 100)``."""
    return f"(list_sort(list({column}) FILTER ({column} IS NOT NULL)))[(count({column}) * {percent} + 99) // 100]"


EVENT_LOG = with_time("inventory_events")
SNAPSHOTS = with_time("inventory_snapshots")
DECODED_LINES = decoded(f"(FROM event_lines WHERE {IS_NON_BLANK_LINE})", "line_text")
MESSAGES = decoded(
    "(SELECT *, try(decode(msg_value)) AS text FROM topic_messages)", "text"
)

PAIRS = pairs(EVENT_LOG)
TIMESTAMPED_PAIRS = f"(FROM {PAIRS} WHERE event_time IS NOT NULL)"
LAGS = f"(FROM {PAIRS} WHERE atp_qty >= qty AND lag IS NOT NULL)"
POSITION_EVENTS = f"(FROM {EVENT_LOG} WHERE {HAS_POSITION_AND_TIME})"
