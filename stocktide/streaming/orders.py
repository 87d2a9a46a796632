"""Streaming order and allocation tables, updated whenever a late event arrives."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from stocktide.errors import InvalidArgumentError
from stocktide.functions.steps import Transform
from stocktide.functions.stock import had_stock, is_type
from stocktide.functions.times import DAY, HOUR, MINUTE, period_start
from stocktide.operators import metrics
from stocktide.operators.crowded_orders import SkewedOrders
from stocktide.operators.events import timed
from stocktide.operators.joins import join_null_safe, lookup_table
from stocktide.operators.lags import Lags
from stocktide.operators.matches import Matches
from stocktide.operators.messages import MESSAGE_POSITION
from stocktide.operators.orders import (
    compute_order_outcomes,
    compute_timestamped_outcomes,
)
from stocktide.operators.timeline import Timeline, aggregate_over_key
from stocktide.schema import ALLOCATED, BUCKET_SECONDS, ORDER_CREATED, SLA_SECONDS
from stocktide.sources.merge_table import latest_by_key, sum_by_key
from stocktide.streaming.order_history import COPIES_COL, OrderHistoryJob
from stocktide.workspace import materialize


def _sequence_number(events: DataFrame) -> Column:
    """Return a number that distinguishes duplicate events, for either a log or a topic source."""
    if "event_seq" in events.columns:
        return col("event_seq")
    if set(MESSAGE_POSITION) <= set(events.columns):
        return xxhash64(*MESSAGE_POSITION)
    raise InvalidArgumentError("Orders can only be matched live on a topic or a log.")


def _to_history_rows(events: DataFrame, *line_fields: str) -> DataFrame:
    """Convert events to history rows, with times in epoch seconds and ``line_fields`` set only on order lines."""
    is_order = is_type(ORDER_CREATED)
    return events.select(
        "order_id",
        is_order.alias("is_order"),
        _sequence_number(events).alias("event_seq"),
        unix_seconds("event_time").alias("second"),
        *(when(is_order, col(name)).alias(name) for name in line_fields),
    )


def _history_to_events(history: DataFrame) -> DataFrame:
    event_type = when(col("is_order"), ORDER_CREATED).otherwise(ALLOCATED)
    return history.withColumns(
        {"event_type": event_type, "event_time": timestamp_seconds("second")}
    )


def _build_signed_versions(
    events: DataFrame, in_current: Column, in_previous: Column
) -> DataFrame:
    """Emit each order under two ids: its current version with ``sign`` 1 and its pre-batch version with -1."""
    signs = array_compact(array(when(in_current, 1), when(in_previous, -1)))
    return events.withColumn("sign", explode(signs)).withColumn(
        "order_id", concat("sign", "order_id")
    )


def _build_non_hot_versions(history: DataFrame) -> DataFrame:
    """Like ``_build_signed_versions``, but an id that has become hot only retracts its previous contribution."""
    return _build_signed_versions(
        _history_to_events(history), ~col("is_outgrown"), ~col("is_new")
    )


def _day(second: Column) -> Column:
    return floor(second / DAY)


def _compute_net_change(signed_counts: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Compute the batch's net change to each count, given counts grouped by ``keys`` and ``sign``."""
    deltas = {
        name: col(name) * col("sign")
        for name in signed_counts.columns
        if name not in keys
    }
    return sum_by_key(keys)(signed_counts.withColumns(deltas).drop("sign"))


class LiveSuccess(OrderHistoryJob):
    """Streaming allocation success metric. Each batch stores the count deltas for each bucket.

    A new allocation for a hot id adds a pair to every historical line of that id. To avoid rewriting all their
    buckets in each batch, those pair counts are stored as two factors: lines per bucket and allocations per id.
    """

    _BUCKET = ("bucket_start", "fc_id", "region")
    _FIELDS = ("fc_id", "region", "sign")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = self.table("counts", sum_by_key(self._BUCKET))
        self.factors = self.table(
            "factors", sum_by_key(("order_id", "is_order", *self._BUCKET))
        )
        event_keys = ("order_id", "is_order", "second", "fc_id", "region", "day")
        self.crowded = self.table("crowded", sum_by_key(event_keys), cluster_by="day")

    def select(self, events: DataFrame) -> DataFrame:
        return _to_history_rows(
            events.where(is_type(ORDER_CREATED, ALLOCATED)), "fc_id", "region"
        )

    def update(
        self, history: DataFrame, hot_events: DataFrame | None, batch_id: int
    ) -> None:
        lines = compute_timestamped_outcomes(
            _build_non_hot_versions(history), fields=self._FIELDS
        )
        if hot_events is not None:
            new_events = hot_events.dropna(subset="second").withColumn(
                "day", _day(col("second"))
            )
            lines = lines.unionByName(
                self._crowded_successes(new_events, batch_id), allowMissingColumns=True
            )
            self.crowded.commit(batch_id, new_events)
            self.factors.commit(batch_id, self._factors_of(hot_events))
        self.counts.commit(
            batch_id,
            _compute_net_change(
                metrics.success_counts(lines, keys=self._FIELDS), self._BUCKET
            ),
        )

    def read(self) -> DataFrame:
        # Counts are committed last, so any factors with a later version belong to an incomplete batch.
        next_version = (self.counts.latest_version() or 0) + 1
        counts = self.counts.read(before=next_version)
        if self.factors.latest_version(before=next_version) is not None:
            counts = sum_by_key(self._BUCKET)(
                counts.unionByName(
                    self._multiplied(self.factors.read(before=next_version))
                )
            )
        return metrics.success_table(counts)

    def _crowded_successes(self, new_events: DataFrame, batch_id: int) -> DataFrame:
        """Compute signed outcomes for hot order lines, reading only days within the SLA window of ``new_events``."""
        second = col("second")
        events = new_events.withColumn("is_new", lit(True))
        if self.crowded.latest_version(before=batch_id) is not None:
            window_days = explode(
                sequence(_day(second - SLA_SECONDS), _day(second + SLA_SECONDS))
            )
            days = [
                day for (day,) in new_events.select(window_days).distinct().collect()
            ]
            prior_events = self.crowded.read(
                batch_id, narrow=lambda df: df.where(col("day").isin(days))
            )
            prior_events = prior_events.join(
                new_events.select("order_id").distinct(), "order_id", "semi"
            )
            events = events.unionByName(prior_events.withColumn("is_new", lit(False)))
        versions = _build_signed_versions(
            _history_to_events(events), lit(True), ~col("is_new")
        ).withColumn("event_seq", second)
        lines = compute_order_outcomes(
            materialize(versions, "crowded-moments"),
            fields=self._FIELDS,
            copies=COPIES_COL,
        )
        return lines.withColumns(
            {
                "pair_count": lit(0),
                "success_count": col("success_count") * col(COPIES_COL),
            }
        )

    @staticmethod
    def _factors_of(hot_events: DataFrame) -> DataFrame:
        events = _history_to_events(hot_events).where(
            ~col("is_order") | col("second").isNotNull()
        )
        bucket = when(
            col("is_order"), period_start("event_time", BUCKET_SECONDS)
        ).alias("bucket_start")
        return events.groupBy("order_id", "is_order", bucket, "fc_id", "region").agg(
            F.sum(COPIES_COL).alias(COPIES_COL)
        )

    def _multiplied(self, factors: DataFrame) -> DataFrame:
        allocations = factors.where(~col("is_order")).select(
            "order_id", col(COPIES_COL).alias("allocations")
        )
        pair_count = (col(COPIES_COL) * coalesce("allocations", lit(1))).alias(
            "pair_count"
        )
        lines = factors.where("is_order").join(allocations, "order_id", "left")
        return lines.select(*self._BUCKET, pair_count, lit(0).alias("success_count"))


class LiveLag(OrderHistoryJob):
    """Mean and exact 95th-percentile allocation lag per fulfillment center and order hour.

    Lags of non-hot orders are stored in a histogram. The hours affected by a batch are re-aggregated from it,
    together with the hot ids, which are stored as counts per second and whose pairs are never enumerated.
    A new allocation affects every hour of a hot id, at a cost that scales with its distinct seconds, not its events.
    """

    _HOUR = ("fc_id", "hour_start")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.histogram = self.table(
            "histogram", sum_by_key((*self._HOUR, "lag", "day")), cluster_by="day"
        )
        # Batches scan this table in full, so frequent compaction is worth the cost.
        self.crowded = self.table(
            "crowded",
            sum_by_key(("order_id", "is_order", "second", "fc_id")),
            compact_every=4,
        )
        self.result = self.table("result", latest_by_key(("order_fc_id", "hour_start")))

    def select(self, events: DataFrame) -> DataFrame:
        is_eligible = col("order_id").isNotNull() & (
            is_type(ALLOCATED) | (is_type(ORDER_CREATED) & had_stock())
        )
        return _to_history_rows(
            timed(events.where(is_eligible)), "fc_id", "qty", "atp_qty"
        )

    def update(
        self, history: DataFrame, hot_events: DataFrame | None, batch_id: int
    ) -> None:
        non_hot_versions = _build_non_hot_versions(history)
        day = _day(unix_seconds("hour_start"))
        signed_lags = (
            Matches.of(non_hot_versions, ("fc_id", "sign"), bounded=True)
            .lags()
            .transform(self._with_hour)
        )
        deltas = _compute_net_change(
            signed_lags.listed.select(*self._HOUR, "lag", "sign", "pairs"),
            (*self._HOUR, "lag"),
        )
        self.histogram.commit(batch_id, deltas.withColumn("day", day))

        lines = history.where("is_order").select("is_order", "second", "fc_id")
        if hot_events is not None:
            self.crowded.commit(batch_id, hot_events.drop("qty", "atp_qty"))
            allocated_ids = (
                hot_events.where(~col("is_order")).select("order_id").distinct()
            )
            for affected_events in (
                hot_events,
                self.crowded.read().join(allocated_ids, "order_id", "semi"),
            ):
                lines = lines.union(
                    affected_events.where("is_order").select(lines.columns)
                )
        hours = materialize(
            self._with_hour(_history_to_events(lines)).select(*self._HOUR).distinct(),
            "hours",
        )
        hour_count, days = hours.agg(count("*"), collect_set(day)).first()
        affected_hours = lookup_table(hours, hour_count)

        def filter_to_affected_hours(df: DataFrame) -> DataFrame:
            return join_null_safe(df, affected_hours, self._HOUR, "semi")

        lag_counts = self.histogram.read(
            narrow=lambda df: filter_to_affected_hours(df.where(col("day").isin(days)))
        )
        lags = Lags(lag_counts, self._crowded_among(filter_to_affected_hours))
        lag_stats = lags.summary(self._HOUR, {"p95": 0.95}).select(
            col("fc_id").alias("order_fc_id"),
            "hour_start",
            col("pair_count").alias("allocated_orders"),
            (col("lag_total").cast("double") / col("pair_count") / MINUTE).alias(
                "avg_lag_minutes"
            ),
            (col("p95") / MINUTE).alias("p95_lag_minutes"),
        )
        self.result.commit(batch_id, lag_stats)

    def read(self) -> DataFrame:
        return self.result.read()

    def _crowded_among(self, filter_lines: Transform) -> SkewedOrders | None:
        """Return the hot order lines that pass ``filter_lines`` with their ids' allocations, or ``None`` if none do."""
        if self.crowded.latest_version() is None:
            return None
        hot_events = _history_to_events(self.crowded.read())
        lines = materialize(
            filter_lines(self._with_hour(hot_events.where("is_order"))), "crowded-lines"
        )
        if lines.isEmpty():
            return None
        allocations = hot_events.where(~col("is_order")).join(
            lines.select("order_id").distinct(), "order_id", "semi"
        )
        return SkewedOrders.of(
            lines.unionByName(allocations, allowMissingColumns=True), COPIES_COL
        )

    @staticmethod
    def _with_hour(lines: DataFrame) -> DataFrame:
        return lines.withColumn("hour_start", period_start("event_time", HOUR))


class LiveBreaches(OrderHistoryJob):
    """Alerts for orders that were not allocated within the SLA.

    The clock is the maximum event time seen so far. An unallocated order stays pending until the clock passes
    its deadline, then triggers an alert without needing another event of its own. Any later event for the order
    causes a re-evaluation, which retracts or updates the alert. For a hot id, only the events that can still
    affect its alert are stored.
    """

    sla_seconds = SLA_SECONDS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.clock = self.log("clock")
        self.waiting = self.log("waiting")
        self.crowded = self.log("crowded")
        self.alerts = self.table(
            "alerts",
            latest_by_key(["order_id"]),
            purge=lambda alerts: alerts.where("stands"),
        )

    def select(self, events: DataFrame) -> DataFrame:
        # Other event types only advance the clock; a null id keeps them out of state.
        order_id = when(is_type(ORDER_CREATED, ALLOCATED), col("order_id"))
        return _to_history_rows(timed(events).withColumn("order_id", order_id))

    def take_in(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Ingest the batch and advance the clock. Rows with a null id only affect the clock and are not stored."""
        observation = Observation()
        observed_batch = batch.observe(observation, F.max("second").alias("latest"))
        entries = super().take_in(
            observed_batch.where(col("order_id").isNotNull()), batch_id
        )
        self._advance_clock(observation.get["latest"], batch_id)
        return entries

    def update(
        self, history: DataFrame, hot_events: DataFrame | None, batch_id: int
    ) -> None:
        if hot_events is not None:
            history = history.unionByName(
                self._deciding_events(hot_events, batch_id), allowMissingColumns=True
            )
        if self.waiting.latest_version(before=batch_id) is not None:
            history = history.unionByName(
                self._waiting_lines(batch_id), allowMissingColumns=True
            )
        # A non-hot order has only the events held in state, plus at most one pending line.
        sla_status = self._judged(
            history,
            most_per_order=self.most_in_state + 1 if hot_events is None else None,
        )
        # Skip new orders allocated within the SLA: they are not pending and have no alert to retract.
        orders = materialize(
            sla_status.where(col("unserved") | col("seen_before")), "orders"
        )
        max_event_time = self.clock.read().first()[0]

        is_overdue = col("unserved") & (
            col("created") + self.sla_seconds < lit(max_event_time)
        )
        alert_updates = orders.withColumn("stands", is_overdue).where(
            col("stands") | col("seen_before")
        )
        self.alerts.commit(
            batch_id, alert_updates.select("order_id", "created", "allocated", "stands")
        )
        self.waiting.replace(batch_id, orders.where(col("unserved") & ~is_overdue))

    def read(self) -> DataFrame:
        return self.alerts.read().select(
            "order_id",
            timestamp_seconds("created").alias("created_time"),
            timestamp_seconds(col("created") + self.sla_seconds).alias("deadline"),
            timestamp_seconds("allocated").alias("late_allocated_time"),
        )

    def _advance_clock(self, batch_max_time: int | None, batch_id: int) -> None:
        if self.clock.latest_version(before=batch_id) is None:
            clock = self.spark.sql("SELECT CAST(NULL AS bigint) AS second")
        else:
            clock = self.clock.read(before=batch_id)
        self.clock.replace(
            batch_id,
            clock.select(greatest("second", lit(batch_max_time)).alias("second")),
        )

    def _waiting_lines(self, batch_id: int) -> DataFrame:
        """Return the first line of each pending order. A duplicate of that line in the batch is harmless.

        No other events are needed: a late allocation would already have advanced the clock past the deadline.
        """
        return self.waiting.read(before=batch_id).select(
            "order_id",
            lit(True).alias("is_order"),
            col("created").alias("second"),
            (~col("seen_before")).alias("is_new"),
        )

    def _deciding_events(self, hot_events: DataFrame, batch_id: int) -> DataFrame:
        """Store the events that can affect each hot id's alert, and return those for the ids in this batch.

        These are the id's first line, its first allocation at or after that line, and all earlier allocations,
        one of which would count if a line with an even earlier event time arrived late.
        """
        events = hot_events.select("order_id", "is_order", "second")
        if self.crowded.latest_version(before=batch_id) is not None:
            events = events.union(self.crowded.read(before=batch_id))
        second = col("second")
        creation_times = (
            events.where("is_order")
            .groupBy("order_id")
            .agg(F.min(second).alias("created"))
        )
        early_allocation_time = when(
            ~(second >= col("created")).eqNullSafe(True), second
        )
        grouped = events.join(creation_times, "order_id", "left").groupBy(
            "order_id", "is_order", early_allocation_time
        )
        self.crowded.replace(
            batch_id, grouped.agg(F.min(second).alias("second")).select(events.columns)
        )
        affected_events = self.crowded.read().join(
            hot_events.select("order_id").distinct(), "order_id", "semi"
        )
        return affected_events.withColumn("is_new", lit(False))

    def _judged(self, history: DataFrame, most_per_order: int | None) -> DataFrame:
        """Return each order's ``created`` time, first ``allocated`` time at or after it, and whether the SLA is unmet."""
        second = col("second")
        created = col("created")
        within_sla = (col("allocated") <= created + self.sla_seconds).eqNullSafe(True)
        return (
            Timeline.of(history, ["order_id"], ["second"], most_per_order)
            .scan(created=aggregate_over_key(F.min, when(col("is_order"), second)))
            .rows.groupBy("order_id", "created")
            .agg(
                F.min(when(~col("is_order") & (second >= created), second)).alias(
                    "allocated"
                ),
                bool_or(~col("is_new")).alias("seen_before"),
            )
            .withColumn("unserved", created.isNotNull() & ~within_sla)
        )
