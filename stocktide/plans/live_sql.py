"""DuckDB reference SQL for the streaming tables, expressed as equivalent batch queries over the full input."""

from stocktide.plans.fulfillment_sql import allocation_decisions_sql
from stocktide.plans.metrics_sql import (
    inventory_accuracy_sql,
    backorders_sql,
    stock_outs_sql,
    allocation_success_sql,
)
from stocktide.plans.sql_fragments import (
    BACKORDERED_QTY,
    FIELDS,
    IS_BACKORDER,
    HAS_POSITION_AND_TIME,
    IS_STOCK_OUT,
    DECODED_LINES,
    EVENT_LOG,
    MESSAGES,
    MISMATCH_COUNT,
    NEGATIVE_COUNT,
    STOCK_OUT_COUNT,
    floor_time_sql,
    pairs,
    percentile_sql,
)
from stocktide.schema import EVENT_FIELDS

STREAM_STOCK_OUTS = stock_outs_sql(MESSAGES)
STREAM_BACKORDERS = backorders_sql(MESSAGES)
STREAM_INVENTORY_ACCURACY = inventory_accuracy_sql(MESSAGES)
STREAM_ALLOCATION_SUCCESS = allocation_success_sql(MESSAGES)

STREAM_ALLOCATION_DECISIONS = allocation_decisions_sql(
    "(FROM inventory_events WHERE sku_id IS NOT NULL AND fc_id IS NOT NULL)",
    "event_seq",
)

STREAM_CURRENT_POSITIONS = f"""
    SELECT sku_id, fc_id, event_time, event_type, available_qty, allocated_qty, atp_qty
    FROM {MESSAGES} WHERE {HAS_POSITION_AND_TIME}
    QUALIFY row_number() OVER (
        PARTITION BY sku_id, fc_id ORDER BY event_time DESC, msg_time DESC, msg_partition DESC, msg_offset DESC) = 1"""

STREAM_SLIDING_OVERVIEW = f"""
    SELECT period_start, period_start + INTERVAL 15 MINUTE AS period_end, fc_id,
           count(*) FILTER (event_type = 'ORDER_CREATED') AS order_count,
           count(*) FILTER (event_type = 'ALLOCATED') AS allocation_count,
           {STOCK_OUT_COUNT}, {BACKORDERED_QTY}, {NEGATIVE_COUNT}
    FROM (
        SELECT *, {floor_time_sql("event_time", 300)} - to_minutes(unnest([0, 5, 10])) AS period_start
        FROM {MESSAGES} WHERE event_time IS NOT NULL)
    GROUP BY period_start, fc_id"""

STREAM_ALLOCATION_LAG = f"""
    SELECT fc_id AS order_fc_id, {floor_time_sql("event_time", 3600)} AS hour_start, count(*) AS allocated_orders,
           sum(lag) / count(*) / 60 AS avg_lag_minutes, {percentile_sql("lag", 95)} / 60 AS p95_lag_minutes
    FROM {pairs(MESSAGES)} WHERE atp_qty >= qty AND lag IS NOT NULL GROUP BY ALL"""

STREAM_DEDUP_ARCHIVE = f"""
    SELECT DISTINCT {FIELDS}, event_time, event_date FROM {MESSAGES}
    WHERE {" OR ".join(f"{name} IS NOT NULL" for name in EVENT_FIELDS)}"""

STREAM_SLA_BREACHES = f"""
    WITH timed AS MATERIALIZED (
        SELECT order_id, event_type, {floor_time_sql("event_time", 1)} AS moment FROM {EVENT_LOG} WHERE event_time IS NOT NULL),
    orders AS (
        SELECT order_id, min(moment) AS created_time, min(moment) + INTERVAL 600 SECOND AS deadline
        FROM timed WHERE event_type = 'ORDER_CREATED' AND order_id IS NOT NULL GROUP BY ALL)
    SELECT order_id, created_time, deadline, min(moment) FILTER (moment > deadline) AS late_allocated_time
    FROM orders LEFT JOIN (FROM timed WHERE event_type = 'ALLOCATED') USING (order_id)
    WHERE deadline < (SELECT max(moment) FROM timed)
    GROUP BY order_id, created_time, deadline HAVING count(*) FILTER (moment BETWEEN created_time AND deadline) = 0"""

METRICS_INCREMENTAL_MERGE = f"""
    SELECT sku_id, fc_id, region, {STOCK_OUT_COUNT}, max(event_time) FILTER ({IS_STOCK_OUT}) AS last_stock_out_time,
           {BACKORDERED_QTY}, count(DISTINCT order_id) FILTER ({IS_BACKORDER}) AS orders_affected,
           max(event_time) FILTER ({IS_BACKORDER}) AS last_backorder_time, {NEGATIVE_COUNT}, {MISMATCH_COUNT}
    FROM {DECODED_LINES} GROUP BY ALL
    HAVING stock_out_count + count(*) FILTER ({IS_BACKORDER}) + negative_inventory_count + mismatch_count > 0"""

ORDER_STATUS_UPSERT = f"""
    SELECT order_id, min(event_time) FILTER (event_type = 'ORDER_CREATED') AS created_time,
           min(event_time) FILTER (event_type = 'ALLOCATED') AS allocated_time,
           min(event_time) FILTER ({IS_BACKORDER}) AS backordered_time,
           CASE WHEN bool_or(event_type = 'ALLOCATED') THEN 'ALLOCATED'
                WHEN bool_or({IS_BACKORDER}) THEN 'BACKORDERED' ELSE 'PENDING' END AS status,
           count(*) AS event_count
    FROM {DECODED_LINES} WHERE order_id IS NOT NULL AND event_type IN ('ORDER_CREATED', 'ALLOCATED', 'BACKORDERED')
    GROUP BY order_id"""
