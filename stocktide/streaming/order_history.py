"""Retrieves the full event history of the orders in a micro-batch.

An order's events can arrive out of order and any number of days apart, and each new event can change
how earlier ones are counted. A stream-stream join would handle this, but it would also shuffle every
event for a hot key to a single task and produce all the pairs there.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    count,
    count_if,
    explode_outer,
    flatten,
    from_json,
    lit,
    raise_error,
    size,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from stocktide.operators.joins import lookup_table
from stocktide.streaming.job import MicroBatchJob, batch_timestamp
from stocktide.workspace import materialize

# Row roles within a batch: a new event, an event restored from state, or a hot key's event count.
_ARRIVED, _RECALLED, _CROWDED = range(3)
_METADATA_COLUMNS = ("role", "stamp", "size", "since")

COPIES_COL = "copies"


class OrderHistoryJob(MicroBatchJob):
    """Calls ``update`` with the full history of each order in a batch, at a cost proportional to batch size.

    The state store holds up to ``most_in_state`` events per order, so normal orders are looked up by
    key. An order ID over this limit is a *hot key*: each of its events is passed on at most once more, as
    counts, and the job persists what it needs. The event journal is only scanned when a key becomes
    hot, and only as far back as that key's first batch.
    """

    most_in_state = 256

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.journal = self.log("journal")

    @abstractmethod
    def select(self, events: DataFrame) -> DataFrame:
        """Select the rows to retain: ``order_id``, ``event_seq``, and string, integer or boolean columns."""

    @abstractmethod
    def update(
        self, history: DataFrame, hot_key_rows: DataFrame | None, batch_id: int
    ) -> None:
        """Apply a batch, given its rows and all earlier rows for the same non-hot orders.

        ``is_new`` flags rows from this batch. ``is_outgrown`` flags earlier rows of keys that become hot in this
        batch. Those also appear in ``hot_key_rows``, along with this batch's rows for all hot keys, with duplicates
        collapsed into a ``copies`` count. ``hot_key_rows`` is ``None`` if the batch contains no hot keys.
        """

    def prepare(self, events: DataFrame) -> DataFrame:
        df = self.select(events).withColumn("stamp", batch_timestamp())
        new_rows = df.withColumns({"role": lit(_ARRIVED), "is_new": lit(True)})
        # A normal order's few events do not need to be distinguished, so ``event_seq`` is omitted from the state.
        state_rows = self._recalled(
            df.where(col("order_id").isNotNull()).drop("event_seq")
        )
        return new_rows.unionByName(state_rows, allowMissingColumns=True)

    def take_in(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Materialize the batch for downstream steps. Executing it also commits its state."""
        return materialize(batch, "history", self.spark)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        observation, role = Observation(), col("role")
        entries = self.take_in(
            batch.observe(observation, count_if(role == _CROWDED).alias("crowded_ids")),
            batch_id,
        )
        self.journal.commit(
            batch_id, entries.where((role == _ARRIVED) & col("order_id").isNotNull())
        )
        history = _entries_to_history(
            entries.where((role == _RECALLED) | col("order_id").isNull()),
            is_outgrown=False,
        )
        hot_keys = entries.where(role == _CROWDED).select("order_id", "size", "since")
        hot_key_rows = None
        if key_count := observation.get["crowded_ids"]:
            hot_events = (
                entries.where(role == _ARRIVED)
                .drop("size", "since")
                .join(lookup_table(hot_keys, key_count), "order_id")
            )
            if (prior_events := self._outgrown(hot_events, batch_id)) is not None:
                history = history.unionByName(
                    _entries_to_history(prior_events, is_outgrown=True)
                )
                hot_events = hot_events.unionByName(prior_events)
            hot_key_rows = materialize(_count_duplicates(hot_events), "crowded")
        self.update(history, hot_key_rows, batch_id)

    def _recalled(self, df: DataFrame) -> DataFrame:
        """Return all rows so far for each order in the batch, or only ``size`` and ``since`` for hot keys."""
        payload_schema = df.drop("order_id").schema
        # Use ordinals as field names to keep the serialized JSON small.
        compact_schema = StructType(
            [
                StructField(str(i), field.dataType)
                for i, field in enumerate(payload_schema)
            ]
        )
        payload_json = to_json(struct(*payload_schema.names).cast(compact_schema))
        # Use a frequent-items sketch as a bounded list: it is exact until it reaches capacity.
        limit = lit(self.most_in_state)
        orders = df.groupBy("order_id").agg(
            count("*").alias("size"),
            F.min("stamp").alias("since"),
            call_function("approx_top_k", payload_json, limit, limit).alias(
                "remembered"
            ),
        )

        within_limit = col("size") <= self.most_in_state
        copies = transform(
            "remembered",
            lambda entry: array_repeat(entry["item"], entry["count"].cast("int")),
        )
        is_complete = ~within_limit | (size("texts") == col("size"))
        payloads = when(is_complete, col("texts")).otherwise(
            raise_error("The state lost events of an order.")
        )
        fields = {
            name: col("fields")[ordinal]
            for name, ordinal in zip(payload_schema.names, compact_schema.names)
        }
        return (
            orders.withColumn("texts", when(within_limit, flatten(copies)))
            .select("order_id", "size", "since", explode_outer(payloads).alias("text"))
            .withColumn("fields", from_json("text", compact_schema))
            .withColumns(
                {"role": when(within_limit, _RECALLED).otherwise(_CROWDED), **fields}
            )
            .withColumn("is_new", col("stamp") == batch_timestamp())
            .drop("text", "fields", "stamp")
        )

    def _outgrown(self, new_rows: DataFrame, batch_id: int) -> DataFrame | None:
        """Return the earlier rows of keys that become hot in this batch, or ``None`` if there are none."""
        prior_count = (F.max("size") - count("*")).alias("earlier")
        hot_keys = new_rows.groupBy("order_id").agg(
            prior_count, F.min("since").alias("since")
        )
        hot_keys = materialize(
            hot_keys.where(col("earlier").between(1, self.most_in_state)), "outgrown"
        )
        key_count, min_timestamp = hot_keys.agg(count("*"), F.min("since")).first()
        if not key_count:
            return None
        journal_rows = self.journal.read(before=batch_id).where(
            col("stamp") >= min_timestamp
        )
        return materialize(
            journal_rows.join(lookup_table(hot_keys, key_count), "order_id", "semi"),
            "outgrown-rows",
        )


def _entries_to_history(entries: DataFrame, is_outgrown: bool) -> DataFrame:
    df = entries.drop(*_METADATA_COLUMNS).withColumn("is_outgrown", lit(is_outgrown))
    return df.withColumn("is_new", col("is_new") & ~col("is_outgrown"))


def _count_duplicates(entries: DataFrame) -> DataFrame:
    df = entries.drop(*_METADATA_COLUMNS, "event_seq", "is_new")
    return df.groupBy(*df.columns).agg(count("*").alias(COPIES_COL))
