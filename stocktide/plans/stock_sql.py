"""DuckDB SQL for the inventory time-series queries."""

from stocktide.plans.sql_fragments import (
    BACKORDERED_QTY,
    POSITION_WINDOW,
    SNAPSHOTS,
    HAS_POSITION_AND_TIME,
    IS_STOCK_OUT,
    EVENT_LOG,
    MISMATCH_COUNT,
    NEGATIVE_COUNT,
    PAIRS,
    POSITION_EVENTS,
    STOCK_OUT_COUNT,
    second,
)

_LEDGER = f"""(
    SELECT *,
        (sum(coalesce(CASE event_type WHEN 'STOCK_UPDATE' THEN available_qty
                                      WHEN 'INVENTORY_ADJUSTMENT' THEN qty END, 0))
            OVER since_update)::BIGINT AS ledger_available,
        (sum(coalesce(CASE event_type WHEN 'STOCK_UPDATE' THEN allocated_qty WHEN 'ALLOCATED' THEN qty END, 0))
            OVER since_update)::BIGINT AS ledger_allocated
    FROM (SELECT *, count(*) FILTER (event_type = 'STOCK_UPDATE') OVER ({POSITION_WINDOW}) AS updates FROM {POSITION_EVENTS})
    WINDOW since_update AS (PARTITION BY sku_id, fc_id, updates ORDER BY event_time, event_seq))"""

STOCK_LEDGER = f"""
    SELECT event_seq, sku_id, fc_id, event_time, ledger_available, ledger_allocated,
           greatest(ledger_available - ledger_allocated, 0) AS ledger_atp
    FROM {_LEDGER}"""

LEDGER_DRIFT = f"""
    SELECT sku_id, fc_id, count(*) AS event_count, count(*) FILTER (drift > 5) AS drift_count,
           min(event_time) FILTER (drift > 5) AS first_drift_time, max(drift) AS max_drift
    FROM (
        SELECT *, greatest(coalesce(abs(available_qty - ledger_available), 0),
                           coalesce(abs(allocated_qty - ledger_allocated), 0)) AS drift
        FROM {_LEDGER})
    GROUP BY ALL HAVING max_drift > 5"""

CYCLE_COUNT_SHRINKAGE = f"""
    SELECT *, (sum(units_found - units_lost) OVER (PARTITION BY fc_id ORDER BY event_date))::BIGINT AS running_net_units
    FROM (
        SELECT fc_id, event_date, count(*) AS adjustment_count, sum(greatest(-units, 0))::BIGINT AS units_lost,
               sum(greatest(units, 0))::BIGINT AS units_found,
               count(*) FILTER (available_qty < 0 AND available_qty - units >= 0) AS turned_negative
        FROM (SELECT *, coalesce(qty, 0)::BIGINT AS units FROM {EVENT_LOG})
        WHERE event_type = 'INVENTORY_ADJUSTMENT' AND event_time IS NOT NULL GROUP BY ALL)"""

STOCK_OUT_EPISODES = f"""
    WITH placed AS MATERIALIZED (FROM {POSITION_EVENTS}),
    readings AS (
        SELECT *, count(*) FILTER (available_qty <> 0) OVER ({POSITION_WINDOW}) AS run,
               lead(event_time) OVER ({POSITION_WINDOW}) AS next_time
        FROM placed WHERE event_type = 'STOCK_UPDATE' AND available_qty IS NOT NULL),
    outages AS (
        SELECT first(event_seq ORDER BY event_time, event_seq) AS first_event_seq, sku_id, fc_id,
               min(event_time) AS start_time, last(next_time ORDER BY event_time, event_seq) AS end_time,
               count(*) AS zero_readings
        FROM readings WHERE available_qty = 0 GROUP BY sku_id, fc_id, run)
    SELECT first_event_seq, sku_id, fc_id, start_time, end_time,
           {second("end_time")} - {second("start_time")} AS duration_seconds, zero_readings,
           (SELECT coalesce(sum(qty), 0)::BIGINT FROM placed p
            WHERE p.event_type = 'ORDER_CREATED' AND p.sku_id = o.sku_id AND p.fc_id = o.fc_id
              AND p.event_time >= start_time AND (end_time IS NULL OR p.event_time < end_time)) AS ordered_qty
    FROM outages o"""

IN_STOCK_RATE = f"""
    WITH spans AS (
        SELECT sku_id, fc_id, atp_qty, greatest(event_time, TIMESTAMP '2025-02-24') AS since,
               least(lead(event_time) OVER ({POSITION_WINDOW}), TIMESTAMP '2025-03-10') AS until
        FROM {POSITION_EVENTS} WHERE atp_qty IS NOT NULL)
    SELECT sku_id, fc_id, sum(held)::BIGINT AS known_seconds,
           coalesce(sum(held) FILTER (atp_qty > 0), 0)::BIGINT AS in_stock_seconds,
           100 * in_stock_seconds / known_seconds AS in_stock_rate
    FROM (SELECT *, greatest({second("until")} - {second("since")}, 0) AS held FROM spans)
    GROUP BY sku_id, fc_id HAVING known_seconds > 0"""

POSITION_HISTORY = f"""
    WITH kept AS (
        SELECT *, [available_qty, allocated_qty, atp_qty]::VARCHAR AS stock FROM {POSITION_EVENTS}
        QUALIFY event_seq = max(event_seq) OVER (PARTITION BY sku_id, fc_id, event_time)),
    changes AS (SELECT * FROM kept QUALIFY stock IS DISTINCT FROM lag(stock) OVER ({POSITION_WINDOW}))
    SELECT sku_id, fc_id, event_time AS valid_from, lead(event_time) OVER ({POSITION_WINDOW}) AS valid_to,
           available_qty, allocated_qty, atp_qty
    FROM changes"""

DAILY_CLOSING_STOCK = f"""
    SELECT sku_id, fc_id, stock_date, available_qty, allocated_qty, atp_qty, event_time AS reading_time,
           count(*) FILTER (event_date = stock_date) OVER (PARTITION BY sku_id, fc_id, stock_date) AS event_count
    FROM {POSITION_EVENTS}
    JOIN (SELECT DATE '2025-02-24' + n::INTEGER AS stock_date FROM range(14) days(n)) ON event_date <= stock_date
    QUALIFY row_number() OVER (PARTITION BY sku_id, fc_id, stock_date ORDER BY event_time DESC, event_seq DESC) = 1"""

SNAPSHOT_RECONCILIATION = f"""
    WITH counts AS (
        SELECT DISTINCT sku_id, fc_id, event_time AS snapshot_time, available_qty AS counted_qty
        FROM {SNAPSHOTS} WHERE {HAS_POSITION_AND_TIME}),
    compared AS (
        SELECT c.*, last(e.available_qty ORDER BY e.event_time, e.event_seq) AS logged_qty
        FROM counts c LEFT JOIN (FROM {POSITION_EVENTS} WHERE available_qty IS NOT NULL) e
          ON e.sku_id = c.sku_id AND e.fc_id = c.fc_id AND e.event_time <= c.snapshot_time
        GROUP BY ALL)
    SELECT *, counted_qty::BIGINT - logged_qty AS difference,
           CASE WHEN logged_qty IS NULL THEN 'not_logged' WHEN counted_qty IS NULL THEN 'not_counted'
                WHEN abs(difference) > 5 THEN 'mismatch' ELSE 'match' END AS status
    FROM compared"""

DAYS_OF_COVER = f"""
    SELECT *, greatest(atp_qty, 0)::BIGINT * 7 / nullif(ordered_qty_7d, 0) AS days_of_cover FROM (
        SELECT sku_id, fc_id, last(atp_qty ORDER BY event_time, event_seq) FILTER (atp_qty IS NOT NULL) AS atp_qty,
               coalesce(sum(qty) FILTER (
                   event_type = 'ORDER_CREATED' AND qty > 0 AND event_time > TIMESTAMP '2025-03-03'), 0)::BIGINT
                   AS ordered_qty_7d
        FROM {POSITION_EVENTS} WHERE event_time <= TIMESTAMP '2025-03-10' GROUP BY ALL)
    WHERE atp_qty IS NOT NULL"""

CURRENT_POSITIONS_UPSERT = f"""
    SELECT sku_id, fc_id, event_time AS reading_time, source, available_qty, allocated_qty, atp_qty
    FROM (SELECT *, 'event' AS source FROM {EVENT_LOG} UNION ALL BY NAME SELECT *, 'snapshot' AS source FROM {SNAPSHOTS})
    WHERE {HAS_POSITION_AND_TIME}
    QUALIFY row_number() OVER (PARTITION BY sku_id, fc_id ORDER BY event_time DESC, event_seq DESC NULLS LAST,
        available_qty DESC NULLS LAST, allocated_qty DESC NULLS LAST, atp_qty DESC NULLS LAST) = 1"""

SKU_ABC_CLASSES = """
    WITH totals AS (
        SELECT sku_id, sum(qty)::BIGINT AS ordered_qty FROM inventory_events
        WHERE event_type = 'ORDER_CREATED' AND sku_id IS NOT NULL AND qty > 0 GROUP BY ALL),
    ranking AS (
        SELECT *, row_number() OVER by_units AS sku_rank, sum(ordered_qty) OVER by_units AS through,
               sum(ordered_qty) OVER () AS total
        FROM totals WINDOW by_units AS (ORDER BY ordered_qty DESC, sku_id))
    SELECT sku_id, ordered_qty, sku_rank, 100 * through / total AS cumulative_share,
           CASE WHEN 100 * (through - ordered_qty) < 80 * total THEN 'A'
                WHEN 100 * (through - ordered_qty) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
    FROM ranking"""

SKU_HEALTH_SCORECARD = f"""
    WITH stock AS (
        SELECT sku_id, {STOCK_OUT_COUNT}, count(DISTINCT fc_id) FILTER ({IS_STOCK_OUT}) AS stock_out_fcs,
               {BACKORDERED_QTY}, {NEGATIVE_COUNT}, {MISMATCH_COUNT}
        FROM inventory_events GROUP BY ALL),
    service AS (SELECT sku_id, count(*) AS n, count(*) FILTER (success) AS k FROM {PAIRS} GROUP BY ALL)
    SELECT stock.*, coalesce(n, 0) AS pair_count, 100 * k / n AS success_rate
    FROM stock LEFT JOIN service ON stock.sku_id IS NOT DISTINCT FROM service.sku_id"""

REORDER_POINTS = f"""
    WITH known AS MATERIALIZED (FROM {POSITION_EVENTS} WHERE event_time < TIMESTAMP '2025-03-10'),
    stock AS (
        SELECT sku_id, fc_id, last(atp_qty ORDER BY event_time, event_seq) AS atp_qty
        FROM known WHERE atp_qty IS NOT NULL GROUP BY ALL),
    daily AS (
        SELECT sku_id, fc_id, event_date, sum(qty) AS units
        FROM known WHERE event_type = 'ORDER_CREATED' AND qty > 0 AND event_date >= DATE '2025-02-24' GROUP BY ALL),
    demand AS (
        SELECT sku_id, fc_id, sum(units)::BIGINT AS ordered_qty,
               sqrt(14 * sum(units * units) - sum(units) * sum(units)) / 14 AS daily_stddev
        FROM daily GROUP BY ALL)
    SELECT *, ceil(ordered_qty * 3 / 14 + daily_stddev * 1.6448536269514715 * sqrt(3))::BIGINT AS reorder_point,
           reorder_point - greatest(atp_qty, 0) AS shortfall_qty
    FROM stock JOIN demand USING (sku_id, fc_id) WHERE shortfall_qty > 0"""

OVERDUE_COUNTS = f"""
    WITH sightings AS (
        SELECT sku_id, fc_id, event_time, event_type = 'STOCK_UPDATE' AND available_qty IS NOT NULL AS confirms
        FROM {EVENT_LOG}
        UNION ALL SELECT sku_id, fc_id, event_time, true FROM {SNAPSHOTS} WHERE available_qty IS NOT NULL),
    latest AS (
        SELECT sku_id, fc_id, max(event_time) FILTER (confirms) AS last_confirmed_time,
               max(event_time) AS last_event_time
        FROM sightings WHERE {HAS_POSITION_AND_TIME} AND event_time <= TIMESTAMP '2025-03-10' GROUP BY ALL)
    SELECT *, ({second("TIMESTAMP '2025-03-10'")} - {second("last_confirmed_time")}) // 3600 AS unconfirmed_hours
    FROM latest WHERE last_confirmed_time IS NULL
      OR last_confirmed_time < TIMESTAMP '2025-03-07' AND last_event_time > last_confirmed_time"""
