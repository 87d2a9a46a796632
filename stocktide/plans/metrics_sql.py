"""DuckDB reference SQL for the core metrics."""

from stocktide.plans.sql_fragments import (
    BACKORDERED_QTY,
    IS_BACKORDER,
    IS_STOCK_OUT,
    DECODED_LINES,
    EVENT_LOG,
    MISMATCH_COUNT,
    NEGATIVE_COUNT,
    PAIRS,
    floor_time_sql,
    pairs,
    percentile_sql,
    rounded_ratio_sql,
)


def stock_outs_sql(events: str) -> str:
    """Build the stock-out metric query over the ``events`` relation."""
    return f"""
        SELECT sku_id, fc_id, region, count(*) AS stock_out_count, max(event_time) AS last_stock_out_time
        FROM {events} WHERE {IS_STOCK_OUT} GROUP BY ALL"""


def backorders_sql(events: str) -> str:
    """Build the backorder metric query over the ``events`` relation."""
    return f"""
        SELECT sku_id, fc_id, region, {BACKORDERED_QTY}, count(DISTINCT order_id) AS orders_affected,
               max(event_time) AS last_backorder_time
        FROM {events} WHERE {IS_BACKORDER} GROUP BY ALL"""


def inventory_accuracy_sql(events: str) -> str:
    """Build the inventory accuracy metric query over the ``events`` relation."""
    return f"""
        SELECT sku_id, fc_id, region, {NEGATIVE_COUNT}, {MISMATCH_COUNT}
        FROM {events} GROUP BY ALL HAVING negative_inventory_count + mismatch_count > 0"""


def allocation_success_sql(events: str) -> str:
    """Build the allocation success metric query over the ``events`` relation."""
    return f"""
        SELECT bucket_start, bucket_start + INTERVAL 5 MINUTE AS bucket_end, order_fc_id, order_region,
               n AS orders_created, k AS orders_allocated_within_10_min,
               {rounded_ratio_sql("100 * k", "n")} AS allocation_success_rate
        FROM (
            SELECT {floor_time_sql("event_time", 300)} AS bucket_start, fc_id AS order_fc_id, region AS order_region,
                   count(*) AS n, count(*) FILTER (success) AS k
            FROM {pairs(events)} WHERE event_time IS NOT NULL GROUP BY ALL)"""


def allocation_lag_sql(events: str) -> str:
    """Build the allocation lag metric query over the ``events`` relation."""
    return f"""
        SELECT sku_id AS order_sku_id, fc_id AS order_fc_id, region AS order_region, count(*) AS allocated_orders,
               {rounded_ratio_sql("sum(lag)", "60 * count(lag)")} AS avg_lag_minutes,
               {percentile_sql("lag", 95)} / 60 AS p95_lag_minutes
        FROM {pairs(events)} WHERE atp_qty >= qty AND allocated_time IS NOT NULL GROUP BY ALL"""


_PAIR_COLUMNS = """
    order_id, sku_id AS order_sku_id, fc_id AS order_fc_id, region AS order_region, qty AS order_qty,
    atp_qty AS order_atp_qty, event_time AS order_created_time, allocated_time, lag / 60 AS allocation_lag_minutes,
    lag BETWEEN 0 AND 600 AS allocated_within_10_min, atp_qty >= qty AS atp_available_at_order"""

STOCK_OUTS = stock_outs_sql(EVENT_LOG)
BACKORDERS = backorders_sql(EVENT_LOG)
INVENTORY_ACCURACY = inventory_accuracy_sql(EVENT_LOG)
ALLOCATION_SUCCESS_5M = allocation_success_sql(EVENT_LOG)
ALLOCATION_LAG = allocation_lag_sql(EVENT_LOG)

ORDER_ALLOCATION_PAIRS = f"SELECT {_PAIR_COLUMNS} FROM {PAIRS}"

ORDER_FIRST_ALLOCATION = f"""
    SELECT event_seq, {_PAIR_COLUMNS} FROM {PAIRS}
    QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY allocated_time NULLS LAST) = 1"""

BATCH_METRICS_PUBLISH = f"""
    WITH decoded AS MATERIALIZED (FROM {DECODED_LINES})
    SELECT table_name, row_count, coalesce(total, 0)::BIGINT AS total FROM (
        SELECT 'stock_outs' AS table_name, count(*) AS row_count, sum(stock_out_count) AS total
        FROM ({stock_outs_sql("decoded")})
        UNION ALL SELECT 'backorders', count(*), sum(backordered_qty) FROM ({backorders_sql("decoded")})
        UNION ALL SELECT 'inventory_accuracy', count(*), sum(negative_inventory_count + mismatch_count)
        FROM ({inventory_accuracy_sql("decoded")})
        UNION ALL SELECT 'allocation_success_5m', count(*), sum(orders_allocated_within_10_min)
        FROM ({allocation_success_sql("decoded")})
        UNION ALL SELECT 'allocation_lag', count(*), sum(allocated_orders) FROM ({allocation_lag_sql("decoded")}))"""

TOP_STOCK_OUTS = f"""{STOCK_OUTS}
    ORDER BY stock_out_count DESC, last_stock_out_time DESC NULLS LAST, sku_id, fc_id, region LIMIT 50"""

TOP_BACKORDERS = f"{BACKORDERS} ORDER BY backordered_qty DESC, orders_affected DESC, sku_id, fc_id, region LIMIT 50"

TOP_INVENTORY_ACCURACY = f"""{INVENTORY_ACCURACY}
    ORDER BY negative_inventory_count DESC, mismatch_count DESC, sku_id, fc_id, region LIMIT 50"""

LATEST_ALLOCATION_SUCCESS = f"{ALLOCATION_SUCCESS_5M} ORDER BY bucket_start DESC, order_fc_id, order_region LIMIT 50"

TOP_ALLOCATION_LAG = f"""{ALLOCATION_LAG}
    ORDER BY p95_lag_minutes DESC NULLS LAST, order_sku_id, order_fc_id, order_region LIMIT 50"""

METRIC_JSON_ROWS = f"""
    SELECT *, json_object(
        'sku_id', sku_id, 'fc_id', fc_id, 'region', region, 'stock_out_count', stock_out_count,
        'last_stock_out_time', strftime(last_stock_out_time, '%Y-%m-%dT%H:%M:%S.%fZ'))::VARCHAR AS row_json
    FROM ({STOCK_OUTS})"""
