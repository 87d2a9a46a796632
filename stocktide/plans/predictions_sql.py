"""DuckDB reference SQL for model training data, holdout labels and the naive baselines the models must beat."""

from stocktide.plans.sql_fragments import (
    IS_STOCK_OUT,
    LAGS,
    EVENT_LOG,
    POSITION_EVENTS,
    TIMESTAMPED_PAIRS,
)

_IS_BEFORE_CUTOFF = "event_time < TIMESTAMP '2025-03-07'"
_ORDERS = f"(FROM {EVENT_LOG} WHERE event_type = 'ORDER_CREATED' AND sku_id IS NOT NULL AND event_time IS NOT NULL)"
_SLA_MISS_LABELS = f"(SELECT event_seq, event_time, NOT bool_or(success) AS missed FROM {TIMESTAMPED_PAIRS} GROUP BY ALL)"
_LAG_LABELS = f"(SELECT event_seq, event_time, min(lag) AS lag_seconds FROM {LAGS} WHERE lag >= 0 GROUP BY ALL)"
_TIME_OF_DAY_SHARES = ", ".join(
    f"avg((hour(event_time) // 4 = {bucket})::INTEGER) AS share_{bucket}"
    for bucket in range(6)
)

ATTRIBUTED_LAGS = f"SELECT sku_id, fc_id, lag FROM {LAGS} WHERE lag >= 0 AND sku_id IS NOT NULL AND fc_id IS NOT NULL"
DEMAND_PROFILES = f"SELECT sku_id, count(*) AS order_count, {_TIME_OF_DAY_SHARES} FROM {_ORDERS} GROUP BY ALL"

HOLDOUT_MISSES = (
    f"SELECT event_seq, missed FROM {_SLA_MISS_LABELS} WHERE NOT {_IS_BEFORE_CUTOFF}"
)
TRAINING_MISS_RATE = (
    f"SELECT avg(missed::INTEGER) FROM {_SLA_MISS_LABELS} WHERE {_IS_BEFORE_CUTOFF}"
)

HOLDOUT_LAGS = (
    f"SELECT event_seq, lag_seconds FROM {_LAG_LABELS} WHERE NOT {_IS_BEFORE_CUTOFF}"
)
TRAINING_MEDIAN_LAG = (
    f"SELECT median(lag_seconds) FROM {_LAG_LABELS} WHERE {_IS_BEFORE_CUTOFF}"
)

HOLDOUT_DEMAND = f"""
    SELECT sku_id, forecast_date, sum(if(event_date = forecast_date, qty, 0))::BIGINT AS actual_qty
    FROM (SELECT *, DATE '2025-03-07' + unnest([0, 1, 2]) AS forecast_date FROM {_ORDERS} WHERE qty > 0)
    GROUP BY ALL HAVING bool_or({_IS_BEFORE_CUTOFF})"""

LAST_TRAINING_DAY_DEMAND = f"""
    SELECT sku_id, sum(qty)::BIGINT AS units FROM {_ORDERS} WHERE qty > 0 AND event_date = '2025-03-06' GROUP BY ALL"""

HOLDOUT_STOCK_OUTS = f"""
    SELECT sku_id, fc_id, count(*) FILTER (
               {IS_STOCK_OUT} AND NOT {_IS_BEFORE_CUTOFF} AND event_time < TIMESTAMP '2025-03-10') > 0 AS stocked_out
    FROM {POSITION_EVENTS} GROUP BY ALL HAVING bool_or({_IS_BEFORE_CUTOFF})"""
