"""Maintain a table of the latest reading per position from stock snapshots and event batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from stocktide.functions.stock import has_position
from stocktide.operators.events import timed
from stocktide.schema import POSITION_KEY, STOCK_FIELDS
from stocktide.sources.merge_table import MergeTable

# Deduplication order: latest reading time, then events over snapshots, then highest event sequence,
# and finally the larger quantities to break ties between snapshots.
_PRECEDENCE = ("reading_time", "is_event", "event_seq", *STOCK_FIELDS)


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    latest_reading = F.max(struct(*_PRECEDENCE)).alias("best")
    return (
        readings.groupBy(*POSITION_KEY)
        .agg(latest_reading)
        .select(*POSITION_KEY, "best.*")
    )


class CurrentStock:
    """The current stock table. Conflicts are resolved by event time, so loads are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(spark, path, _get_latest_readings)

    def merge_snapshots(self, snapshots: DataFrame) -> None:
        """Upsert stock snapshots that have an ``event_time``."""
        self._merge(snapshots, is_event=False, sequence=lit(None).cast("long"))

    def merge_events(self, events: DataFrame) -> None:
        """Upsert a batch of events of any type."""
        self._merge(events, is_event=True, sequence=col("event_seq"))

    def read(self) -> DataFrame:
        """Return the time, source and quantities of the latest reading for each position."""
        source = when(col("is_event"), "event").otherwise("snapshot").alias("source")
        return self._table.read().select(
            *POSITION_KEY, "reading_time", source, *STOCK_FIELDS
        )

    def _merge(self, df: DataFrame, is_event: bool, sequence: Column) -> None:
        readings = timed(df.where(has_position())).withColumns(
            {
                "reading_time": col("event_time"),
                "is_event": lit(is_event),
                "event_seq": sequence,
            }
        )
        latest_version = self._table.latest_version()
        self._table.commit(
            0 if latest_version is None else latest_version + 1,
            _get_latest_readings(readings),
        )
