"""DuckDB reference queries for the dashboard panels."""

from stocktide.plans.sql_fragments import (
    BACKORDERED_QTY,
    IS_BACKORDER,
    IS_STOCK_OUT,
    LAGS,
    EVENT_LOG,
    MISMATCH_COUNT,
    NEGATIVE_COUNT,
    PAIRS,
    STOCK_OUT_COUNT,
    floor_time_sql,
    percentile_sql,
    rounded_ratio_sql,
)


def _join_views_sql(rows: str, minutes: str = "v.lookback_minutes") -> str:
    return f"""(
        SELECT v.view_id, e.* FROM {rows} e JOIN dashboard_views v
          ON epoch_us(e.event_time) > epoch_us(v.as_of) - {minutes} * 60000000::BIGINT
         AND epoch_us(e.event_time) <= epoch_us(v.as_of)
         AND (v.fc_id IS NULL OR e.fc_id = v.fc_id)
         AND (v.region IS NULL OR e.region = v.region)
         AND (v.sku_search IS NULL OR contains(lower(e.sku_id), lower(v.sku_search))))"""


def _top_skus_sql(condition: str, agg_expr: str, name: str) -> str:
    return f"""
        SELECT view_id, (row_number() OVER (PARTITION BY view_id ORDER BY {name} DESC, sku_id))::INTEGER AS sku_rank,
               sku_id, {name}
        FROM (SELECT view_id, sku_id, {agg_expr} FROM {_join_views_sql(EVENT_LOG)} WHERE {condition} GROUP BY ALL)
        QUALIFY sku_rank <= 20"""


SCOPED_EVENTS = f"SELECT view_id, event_seq, event_type, sku_id, fc_id, region, event_time FROM {_join_views_sql(EVENT_LOG)}"

KPI_SUCCESS_RATE = f"""
    WITH all_pairs AS MATERIALIZED (FROM {PAIRS}),
    own AS (SELECT view_id, count(*) AS n, count(*) FILTER (success) AS k FROM {_join_views_sql("all_pairs")} GROUP BY ALL),
    last_day AS (
        SELECT view_id, 100 * count(*) FILTER (success) / count(*) AS success_rate_24h
        FROM {_join_views_sql("all_pairs", "1440")} GROUP BY ALL)
    SELECT view_id, coalesce(n, 0) AS pair_count, coalesce(k, 0) AS success_count, 100 * k / n AS success_rate,
           success_rate_24h, 100 * k >= 95 * n AS on_track
    FROM dashboard_views LEFT JOIN own USING (view_id) LEFT JOIN last_day USING (view_id)"""

KPI_NEGATIVE_INVENTORY = f"""
    SELECT view_id, count(e.event_seq) AS negative_inventory_count, count(DISTINCT e.fc_id) AS fc_count,
           count(e.event_seq) > 0 AS needs_review
    FROM dashboard_views LEFT JOIN (FROM {_join_views_sql(EVENT_LOG)} WHERE available_qty < 0) e USING (view_id) GROUP BY ALL"""

KPI_P95_LAG = f"""
    SELECT view_id, count(lag) AS pair_count, {percentile_sql("lag", 95)} / 60 AS p95_lag_minutes,
           p95_lag_minutes < 10 AS under_target
    FROM dashboard_views LEFT JOIN {_join_views_sql(LAGS)} USING (view_id) GROUP BY view_id"""

SUCCESS_TREND = f"""
    SELECT *, {rounded_ratio_sql("100 * success_count", "pair_count")} AS success_rate FROM (
        SELECT view_id, {floor_time_sql("event_time", 300)} AS bucket_start, count(*) AS pair_count,
               count(*) FILTER (success) AS success_count
        FROM {_join_views_sql(PAIRS)} GROUP BY ALL)"""

LAG_HISTOGRAM = f"""
    SELECT view_id, floor(lag / 60)::BIGINT AS lag_bin_minutes, count(*) AS pair_count
    FROM {_join_views_sql(LAGS)} GROUP BY ALL"""

TOP_STOCK_OUT_SKUS = _top_skus_sql(IS_STOCK_OUT, STOCK_OUT_COUNT, "stock_out_count")
TOP_BACKORDER_SKUS = _top_skus_sql(IS_BACKORDER, BACKORDERED_QTY, "backordered_qty")

DETAIL_STOCK_OUTS = f"""
    SELECT view_id, sku_id, fc_id, count(*) AS count, strftime(max(event_time), '%H:%M:%S') AS last_ts
    FROM {_join_views_sql(EVENT_LOG)} WHERE {IS_STOCK_OUT} GROUP BY ALL"""

DETAIL_BACKORDERS = f"""
    SELECT view_id, sku_id, fc_id, region, {BACKORDERED_QTY}, count(DISTINCT order_id) AS orders_affected,
           max(event_time) AS last_backorder_time
    FROM {_join_views_sql(EVENT_LOG)} WHERE {IS_BACKORDER} GROUP BY ALL"""

DETAIL_ACCURACY = f"""
    SELECT view_id, sku_id, fc_id, region, {NEGATIVE_COUNT}, {MISMATCH_COUNT}
    FROM {_join_views_sql(EVENT_LOG)} GROUP BY ALL HAVING negative_inventory_count + mismatch_count > 0"""

_PANELS = {
    "kpi_success_rate": KPI_SUCCESS_RATE,
    "kpi_negative_inventory": KPI_NEGATIVE_INVENTORY,
    "kpi_p95_lag": KPI_P95_LAG,
    "success_trend": SUCCESS_TREND,
    "lag_histogram": LAG_HISTOGRAM,
    "top_stock_out_skus": TOP_STOCK_OUT_SKUS,
    "top_backorder_skus": TOP_BACKORDER_SKUS,
    "detail_stock_outs": DETAIL_STOCK_OUTS,
    "detail_backorders": DETAIL_BACKORDERS,
    "detail_accuracy": DETAIL_ACCURACY,
}

DASHBOARD_REFRESH = " UNION ALL ".join(
    f"""SELECT v.view_id, '{name}' AS panel, count(p.view_id) AS row_count
        FROM dashboard_views v LEFT JOIN ({query}) p ON v.view_id = p.view_id GROUP BY v.view_id"""
    for name, query in _PANELS.items()
)
