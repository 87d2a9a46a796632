"""DuckDB reference SQL for allocation decisions, backorders and SLA metrics."""

from stocktide.plans.sql_fragments import (
    IS_BACKORDER,
    LAGS,
    EVENT_LOG,
    POSITION_EVENTS,
    TIMESTAMPED_PAIRS,
    floor_time_sql,
    percentile_sql,
    second,
)


def allocation_decisions_sql(events: str, order_by: str) -> str:
    """Build SQL that applies the allocation rule per position, resetting the balance at each stock update."""
    return f"""
        WITH RECURSIVE steps AS MATERIALIZED (
            SELECT *, coalesce(qty, 0)::BIGINT AS units,
                   row_number() OVER (PARTITION BY sku_id, fc_id, updates ORDER BY {order_by}) AS step
            FROM (
                SELECT *, count(*) FILTER (event_type = 'STOCK_UPDATE')
                              OVER (PARTITION BY sku_id, fc_id ORDER BY {order_by}) AS updates
                FROM {events} WHERE event_type IN ('STOCK_UPDATE', 'INVENTORY_ADJUSTMENT', 'ORDER_CREATED'))),
        balances AS (
            SELECT sku_id, fc_id, updates, step, 0::BIGINT AS balance FROM steps WHERE step = 1
            UNION ALL
            SELECT sku_id, fc_id, updates, step + 1, CASE
                WHEN event_type = 'STOCK_UPDATE' THEN coalesce(available_qty, 0)::BIGINT - coalesce(allocated_qty, 0)
                WHEN event_type = 'INVENTORY_ADJUSTMENT' THEN balance + units
                WHEN greatest(balance, 0) >= units THEN balance - units
                ELSE balance END
            FROM balances JOIN steps USING (sku_id, fc_id, updates, step))
        SELECT event_seq, order_id, sku_id, fc_id, greatest(balance, 0) AS atp_before,
               CASE WHEN atp_before >= units THEN 'ALLOCATED' ELSE 'BACKORDERED' END AS decision,
               CASE WHEN atp_before < units THEN 'INSUFFICIENT_ATP' END AS reason
        FROM balances JOIN steps USING (sku_id, fc_id, updates, step) WHERE event_type = 'ORDER_CREATED'"""


_BACKORDERED_LINES = f"""(
    SELECT * FROM {EVENT_LOG} WHERE {IS_BACKORDER} AND order_id IS NOT NULL AND sku_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, sku_id ORDER BY event_time, event_seq) = 1)"""

_ALLOCATIONS = f"(FROM {EVENT_LOG} WHERE event_type = 'ALLOCATED')"
_KNOWN_CENTER_EVENTS = f"(SELECT e.* REPLACE (c.region AS region) FROM {POSITION_EVENTS} e JOIN fulfillment_centers c ON e.fc_id = c.fc_id)"

ORDER_ALLOCATION_DECISIONS = allocation_decisions_sql(
    POSITION_EVENTS, "event_time, event_seq"
)

OPEN_BACKORDER_AGING = f"""
    SELECT order_id, sku_id, fc_id, qty, event_time AS backordered_time,
           floor((epoch_us(TIMESTAMP '2025-03-10') - epoch_us(event_time)) / 6e7)::BIGINT AS age_minutes,
           row_number() OVER queue AS queue_place,
           (sum(coalesce(qty, 0)) OVER queue - coalesce(qty, 0))::BIGINT AS qty_ahead
    FROM {_BACKORDERED_LINES} ANTI JOIN {_ALLOCATIONS} USING (order_id, sku_id)
    WINDOW queue AS (PARTITION BY sku_id, fc_id ORDER BY event_time, event_seq)"""

BACKORDER_RECOVERY = f"""
    SELECT fc_id, backorder_date, count(*) AS line_count, count(wait) AS recovered_count,
           count(*) FILTER (wait <= 86400) AS recovered_within_24h, {percentile_sql("wait", 50)} AS median_wait_seconds
    FROM (
        SELECT b.event_seq, b.fc_id, b.event_date AS backorder_date,
               min({second("a.event_time")} - {second("b.event_time")}) AS wait
        FROM {_BACKORDERED_LINES} b LEFT JOIN {_ALLOCATIONS} a
          ON a.order_id = b.order_id AND a.sku_id = b.sku_id AND a.event_time >= b.event_time
        GROUP BY ALL)
    GROUP BY ALL"""

BACKORDER_REROUTE_OPTIONS = f"""
    WITH listed AS MATERIALIZED (FROM {_KNOWN_CENTER_EVENTS}),
    short AS (FROM listed WHERE {IS_BACKORDER} AND qty > 0),
    elsewhere AS (
        SELECT b.event_seq, b.qty, e.fc_id, e.region <> b.region AS is_far,
               last(e.atp_qty ORDER BY e.event_time, e.event_seq) AS stock
        FROM short b JOIN listed e ON e.sku_id = b.sku_id AND e.fc_id <> b.fc_id AND e.event_time <= b.event_time
        WHERE e.atp_qty IS NOT NULL GROUP BY ALL)
    SELECT b.event_seq, b.sku_id, b.fc_id, b.qty, count(o.fc_id) AS option_count,
           first(o.fc_id ORDER BY is_far, stock DESC, o.fc_id) AS best_fc_id,
           first(stock ORDER BY is_far, stock DESC, o.fc_id) AS best_atp_qty
    FROM short b LEFT JOIN (FROM elsewhere WHERE stock >= qty) o ON o.event_seq = b.event_seq GROUP BY ALL"""

STOCK_TRANSFER_PLAN = f"""
    WITH balances AS (
        SELECT sku_id, fc_id, last(available_qty::BIGINT - allocated_qty ORDER BY event_time, event_seq) AS balance
        FROM {_KNOWN_CENTER_EVENTS} WHERE available_qty IS NOT NULL AND allocated_qty IS NOT NULL GROUP BY ALL),
    stretches AS (
        SELECT *, sum(abs(balance)) OVER (PARTITION BY sku_id, sign(balance) ORDER BY abs(balance) DESC, fc_id) AS high,
               high - abs(balance) AS low
        FROM balances)
    SELECT giver.sku_id, giver.fc_id AS from_fc_id, taker.fc_id AS to_fc_id,
           (least(giver.high, taker.high) - greatest(giver.low, taker.low))::BIGINT AS transfer_qty
    FROM stretches giver JOIN stretches taker ON giver.sku_id = taker.sku_id
    WHERE giver.balance > 0 AND taker.balance < 0 AND transfer_qty > 0"""

SLA_MISS_CAUSES = f"""
    WITH missed AS (
        SELECT event_seq, order_id, fc_id, atp_qty < qty AS short, max(lag) AS longest, bool_or(matched) AS allocated
        FROM {TIMESTAMPED_PAIRS} GROUP BY ALL HAVING NOT bool_or(success)),
    causes AS (
        SELECT fc_id, CASE
            WHEN short THEN 'no_stock' WHEN longest > 600 THEN 'slow' WHEN allocated THEN 'bad_clock'
            WHEN order_id IN (SELECT order_id FROM inventory_events WHERE {IS_BACKORDER}) THEN 'backordered'
            ELSE 'no_outcome' END AS cause
        FROM missed)
    SELECT fc_id, cause, count(*) AS order_count,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY fc_id) AS share_of_misses
    FROM causes GROUP BY fc_id, cause"""

SUCCESS_ROLLUP = f"""
    SELECT CASE grouping(region, fc_id, event_date) WHEN 0 THEN 'day' WHEN 1 THEN 'fc' WHEN 3 THEN 'region'
                ELSE 'all' END AS level,
           region, fc_id, event_date AS order_date, count(*) AS pair_count, count(*) FILTER (success) AS success_count,
           100 * success_count / pair_count AS success_rate
    FROM {TIMESTAMPED_PAIRS} GROUP BY ROLLUP (region, fc_id, event_date) HAVING pair_count > 0"""

SUCCESS_ROLLING_24H = f"""
    WITH buckets AS MATERIALIZED (
        SELECT fc_id, {floor_time_sql("event_time", 300)} AS bucket_start, count(*) AS n, count(*) FILTER (success) AS k
        FROM {TIMESTAMPED_PAIRS} GROUP BY ALL)
    SELECT b.fc_id, b.bucket_start, b.n AS pair_count, 100 * b.k / b.n AS success_rate,
           sum(past.n)::BIGINT AS pair_count_24h, 100 * sum(past.k) / sum(past.n) AS success_rate_24h
    FROM buckets b JOIN buckets past ON past.fc_id IS NOT DISTINCT FROM b.fc_id
     AND past.bucket_start > b.bucket_start - INTERVAL 24 HOUR AND past.bucket_start <= b.bucket_start
    GROUP BY ALL"""

SUCCESS_DROP_ALERTS = f"""
    WITH lines AS (SELECT event_seq, fc_id, event_time, NOT bool_or(success) AS missed FROM {TIMESTAMPED_PAIRS} GROUP BY ALL),
    hourly AS MATERIALIZED (
        SELECT fc_id, {floor_time_sql("event_time", 3600)} AS hour_start, count(*) AS n, count(*) FILTER (missed) AS k
        FROM lines GROUP BY ALL),
    expected AS (
        SELECT h.*, (sum(past.k) + 1) / (sum(past.n) + 2) AS p
        FROM hourly h JOIN hourly past ON past.fc_id IS NOT DISTINCT FROM h.fc_id
         AND past.hour_start >= h.hour_start - INTERVAL 24 HOUR AND past.hour_start < h.hour_start
        WHERE h.n >= 5 GROUP BY ALL HAVING sum(past.n) >= 5)
    SELECT fc_id, hour_start, n AS order_count, k AS miss_count, 100 * p AS expected_miss_rate,
           (k - n * p) / sqrt(n * p * (1 - p)) AS z_score
    FROM expected WHERE z_score > 3"""

LAG_PERCENTILE_ROLLUP = f"""
    SELECT CASE grouping(fc_id, event_date) WHEN 0 THEN 'day' WHEN 1 THEN 'fc' ELSE 'all' END AS level,
           fc_id, event_date AS order_date, count(*) AS pair_count, {percentile_sql("lag", 50)} / 60 AS p50_lag_minutes,
           {percentile_sql("lag", 95)} / 60 AS p95_lag_minutes, {percentile_sql("lag", 99)} / 60 AS p99_lag_minutes
    FROM {LAGS} GROUP BY ROLLUP (fc_id, event_date) HAVING pair_count > 0"""

ALLOCATION_RULE_AUDIT = """
    WITH lines AS (
        SELECT fc_id, qty, atp_qty,
               (SELECT list(DISTINCT outcome.event_type) FROM inventory_events outcome
                WHERE outcome.order_id = line.order_id AND outcome.sku_id = line.sku_id
                  AND outcome.event_type IN ('ALLOCATED', 'BACKORDERED')) AS outcomes
        FROM inventory_events line WHERE event_type = 'ORDER_CREATED' AND qty IS NOT NULL AND atp_qty IS NOT NULL),
    judged AS (
        SELECT *, atp_qty < qty AND outcomes = ['ALLOCATED'] AS oversold,
               atp_qty >= qty AND outcomes = ['BACKORDERED'] AS refused
        FROM lines)
    SELECT fc_id, count(*) AS line_count, count(*) FILTER (oversold) AS oversold_lines,
           coalesce(sum(qty::BIGINT - atp_qty) FILTER (oversold), 0)::BIGINT AS oversold_qty,
           count(*) FILTER (refused) AS refused_lines, coalesce(sum(qty) FILTER (refused), 0)::BIGINT AS refused_qty
    FROM judged GROUP BY ALL"""

UNIT_FILL_RATE = f"""
    WITH ordered AS (
        SELECT order_id, sku_id, first(fc_id ORDER BY event_time, event_seq) AS fc_id, min(event_date) AS order_date,
               sum(qty) AS wanted
        FROM {EVENT_LOG} WHERE event_type = 'ORDER_CREATED' AND qty > 0 AND event_time IS NOT NULL
         AND order_id IS NOT NULL AND sku_id IS NOT NULL GROUP BY order_id, sku_id),
    allocated AS (SELECT order_id, sku_id, sum(qty) AS given FROM {_ALLOCATIONS} WHERE qty > 0 GROUP BY ALL)
    SELECT fc_id, order_date, count(*) AS line_count, count(*) FILTER (given >= wanted) AS filled_lines,
           sum(wanted)::BIGINT AS ordered_qty, sum(least(wanted, coalesce(given, 0)))::BIGINT AS filled_qty,
           100 * filled_qty / ordered_qty AS fill_rate
    FROM ordered LEFT JOIN allocated USING (order_id, sku_id) GROUP BY fc_id, order_date"""
