"""DuckDB reference queries for the output of the archiving jobs."""

from stocktide.plans.sql_fragments import (
    BACKORDERED_QTY,
    FIELDS,
    EVENT_LOG,
    MESSAGES,
    MISMATCH_COUNT,
    NEGATIVE_COUNT,
    STOCK_OUT_COUNT,
)

_ARCHIVED_EVENTS = (
    f"(SELECT * REPLACE (nullif(event_type, '') AS event_type) FROM {MESSAGES})"
)

STREAM_RAW_ARCHIVE = f"SELECT {FIELDS}, event_time, event_date FROM {_ARCHIVED_EVENTS}"

STREAM_ARCHIVE_RESTART = f"""
    SELECT event_date, event_type, count(*) AS event_count, coalesce(sum(qty), 0)::BIGINT AS qty_total,
           max(event_time) AS last_event_time
    FROM {_ARCHIVED_EVENTS} GROUP BY ALL"""

STREAM_ARCHIVE_FROM_LATEST = f"""
    SELECT event_date, event_type, count(*) AS event_count FROM {_ARCHIVED_EVENTS}
    WHERE epoch_us(msg_time) >= epoch_us(TIMESTAMP '2025-02-24 12:00:00') GROUP BY ALL"""

ARCHIVE_DAILY_METRICS = f"""
    SELECT event_date, fc_id, count(*) AS event_count, {STOCK_OUT_COUNT}, {BACKORDERED_QTY}, {NEGATIVE_COUNT},
           {MISMATCH_COUNT}
    FROM {MESSAGES} WHERE event_time IS NOT NULL GROUP BY ALL"""

LOG_TOTALS_PER_PARTITION = f"""
    SELECT event_date, nullif(event_type, '') AS event_type, count(*) AS event_count,
           coalesce(sum(qty), 0)::BIGINT AS qty_total, max(event_time) AS last_event_time
    FROM {EVENT_LOG} GROUP BY ALL"""
