"""DuckDB reference SQL for the data quality checks on events and message delivery."""

from stocktide.plans.sql_fragments import (
    FIELDS,
    DECODED_LINES,
    EVENT_LOG,
    MESSAGES,
    second,
)
from stocktide.schema import EVENT_TYPES, QUANTITY_FIELDS, REQUIRED_FIELDS

_HAS_MISSING_FIELD = " OR ".join(
    f"coalesce({name}, '') = ''" for name in REQUIRED_FIELDS
)
_HAS_BAD_QUANTITY = " OR ".join(
    f"{name} IS NULL AND json_type(object, '$.{name}') <> 'NULL'"
    for name in QUANTITY_FIELDS
)

REGION_LOOKUP = """
    SELECT event_seq, e.fc_id, c.region,
           CASE WHEN c.fc_id IS NULL THEN 'unknown_fc' WHEN e.region = c.region THEN 'ok' ELSE 'corrected' END AS status
    FROM inventory_events e LEFT JOIN fulfillment_centers c ON e.fc_id = c.fc_id"""

EVENT_VALIDATION = f"""
    SELECT line_id, file_name, CASE
        WHEN object IS NULL THEN 'not_json'
        WHEN {_HAS_MISSING_FIELD} THEN 'missing_field'
        WHEN event_type NOT IN {EVENT_TYPES} THEN 'unknown_type'
        WHEN event_time IS NULL THEN 'bad_time'
        WHEN {_HAS_BAD_QUANTITY} THEN 'bad_quantity'
        WHEN fc_id NOT IN (SELECT fc_id FROM fulfillment_centers) THEN 'unknown_fc'
        ELSE 'valid' END AS status
    FROM {DECODED_LINES}"""

EVENT_DEDUP = f"SELECT min(event_seq) AS event_seq, {FIELDS}, count(*) AS copies FROM inventory_events GROUP BY ALL"

ORDER_EVENT_ANOMALIES = f"""
    WITH known AS MATERIALIZED (FROM {EVENT_LOG} WHERE order_id IS NOT NULL),
    orders AS (
        SELECT order_id, count(*) AS lines, min(event_time) AS created,
               list(fc_id) FILTER (fc_id IS NOT NULL) AS centers
        FROM known WHERE event_type = 'ORDER_CREATED' GROUP BY ALL),
    outcomes AS (FROM known WHERE event_type IN ('ALLOCATED', 'BACKORDERED')),
    allocations AS (FROM known JOIN orders USING (order_id) WHERE event_type = 'ALLOCATED')
    SELECT * FROM (
        SELECT order_id, 'no_order' AS anomaly, count(*) AS event_count
        FROM outcomes ANTI JOIN orders USING (order_id) GROUP BY order_id
        UNION ALL SELECT order_id, 'no_outcome', lines FROM orders ANTI JOIN outcomes USING (order_id)
        UNION ALL SELECT order_id, 'extra_allocation', count(*) - max(lines) FROM allocations GROUP BY order_id
        UNION ALL SELECT order_id, 'allocated_early', count(*) FROM allocations
        WHERE event_time < created GROUP BY order_id
        UNION ALL SELECT order_id, 'other_fc', count(*) FROM allocations
        WHERE len(centers) > 0 AND NOT list_contains(centers, fc_id) GROUP BY order_id)
    WHERE event_count > 0"""

ARRIVAL_LATENESS = f"""
    SELECT fc_id, count(*) AS message_count, count(*) FILTER (delay > 900) AS late_count,
           count(*) FILTER (delay < 0) AS early_count, max(delay) AS max_delay_seconds,
           count(*) FILTER (event_time < newest - INTERVAL 15 MINUTE) AS behind_count
    FROM (
        SELECT fc_id, event_time, {second("msg_time")} - {second("event_time")} AS delay,
               max(event_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS newest
        FROM {MESSAGES} WHERE event_time IS NOT NULL)
    GROUP BY ALL"""

TOPIC_DELIVERY_AUDIT = """
    SELECT msg_partition, count(*) AS message_count, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
           count(*) FILTER (step > 1) AS gap_count, count(*) FILTER (msg_key IS NULL) AS null_keys,
           count(*) FILTER (msg_value IS NULL) AS null_values,
           count(*) FILTER (msg_value IS NOT NULL AND sending > 1) AS resent_count
    FROM (
        SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS step,
               row_number() OVER (PARTITION BY msg_value ORDER BY msg_time, msg_partition, msg_offset) AS sending
        FROM topic_messages)
    GROUP BY ALL"""
