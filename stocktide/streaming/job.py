"""Base classes and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, unix_millis
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stocktide.errors import InvalidArgumentError
from stocktide.functions.steps import Transform, unchanged
from stocktide.settings import default_settings, get_local_settings
from stocktide.sources.merge_table import COMPACTION_INTERVAL, MergeTable, latest_by_key
from stocktide.workspace import scratch_scope

# Live tables accept arbitrarily late events, so keep their state on disk rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session configuration on startup, so jobs must start one at a time.
_query_start_lock = Lock()


def batch_timestamp() -> Column:
    """Return the planning time that identifies a micro-batch. It is checkpointed, so it is stable on replay."""
    return unix_millis(current_timestamp())


def commit_stateful(table: MergeTable, batch_id: int, changes: DataFrame) -> None:
    """Commit the output of a stateful query's micro-batch.

    A replayed batch may already be in the table. It must still be executed so that Spark commits its state.
    """
    if table.has(batch_id):
        changes.write.format("noop").mode("append").save()
    else:
        table.commit(batch_id, changes)


def start_query(
    writer: DataStreamWriter, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a query with ``every`` as its trigger interval, or with an ``availableNow`` trigger if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


class StreamingJob(ABC):
    """Maintains a result under ``folder`` from an event stream, resuming from its checkpoint on restart.

    The checkpoint and the tables share a directory because neither is valid without the other.
    A job that needs only certain events lists them in ``event_types`` so the source can filter early.
    ``feed_columns`` lists required columns beyond the event fields, which determines the compatible sources.
    """

    event_types: tuple[str, ...] = ()
    feed_columns: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, events: DataFrame) -> DataStreamWriter:
        """Build the stream writer, leaving the checkpoint location and trigger unset."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(self, events: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the job; see ``start_query``."""
        if missing := [
            name for name in self.feed_columns if name not in events.columns
        ]:
            raise InvalidArgumentError(
                f"{type(self).__name__} needs a feed with {', '.join(missing)}."
            )
        writer = self.writer(events)
        with _query_start_lock, default_settings(
            events.sparkSession,
            _ROCKSDB_STATE_SETTINGS | get_local_settings(self.spark.sparkContext),
        ):
            return start_query(writer, f"{self.folder}/checkpoint", every)

    def catch_up(self, events: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(events).awaitTermination()

    def quarantined(self) -> DataFrame | None:
        """Return the quarantined events, or ``None`` if the job has no quarantine."""
        return None

    def superseded(self) -> list[str]:
        """List the directories of the job's tables that are obsolete and no longer read."""
        tables = (attr for attr in vars(self).values() if isinstance(attr, MergeTable))
        return [folder for table in tables for folder in table.superseded()]

    def table(
        self,
        name: str,
        merge: Transform,
        compact_every: int = COMPACTION_INTERVAL,
        cluster_by: str | None = None,
        purge: Transform = unchanged,
    ) -> MergeTable:
        """Return a merge table stored under the job's directory."""
        return MergeTable(
            self.spark, f"{self.folder}/{name}", merge, compact_every, cluster_by, purge
        )

    def log(self, name: str) -> MergeTable:
        """Return a log table. Its rows are never merged, so compaction is disabled."""
        return MergeTable(
            self.spark, f"{self.folder}/{name}", unchanged, compact_every=None
        )


class LiveAggregate(StreamingJob):
    """A streaming aggregation whose changed rows are upserted after every batch.

    There is no watermark, so late events are never dropped and the state holds one row per key.
    """

    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.result = self.table("result", self.merge)

    @abstractmethod
    def aggregate(self, events: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    def changes(self, updated: DataFrame) -> DataFrame:
        """Convert a batch's updated aggregates into the rows to upsert, one per ``keys`` value."""
        return updated

    def merge(self, versions: DataFrame) -> DataFrame:
        """Merge stored changes. Must be associative: merging some batches first must give the same result."""
        return latest_by_key(self.keys)(versions)

    def writer(self, events: DataFrame) -> DataStreamWriter:
        return (
            self.aggregate(events)
            .writeStream.outputMode("update")
            .foreachBatch(self._upsert)
        )

    def read(self) -> DataFrame:
        return self.result.read()

    def _upsert(self, updated: DataFrame, batch_id: int) -> None:
        commit_stateful(self.result, batch_id, self.changes(updated))


class MicroBatchJob(StreamingJob):
    """A job that applies batch operators to each micro-batch."""

    @abstractmethod
    def prepare(self, events: DataFrame) -> DataFrame:
        """Build the input to ``process``. Only filters and projections applied here are pushed down to the source."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch, reading state from before ``batch_id`` so that replays are idempotent."""

    def writer(self, events: DataFrame) -> DataStreamWriter:
        return (
            self.prepare(events)
            .writeStream.outputMode("update")
            .foreachBatch(self._process_and_tidy)
        )

    def _process_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.process(batch, batch_id)
