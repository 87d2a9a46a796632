"""Event topic backed by Kafka or by a directory of Parquet files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, pmod, when, xxhash64

from stocktide.files import SharedPath
from stocktide.functions.json_text import may_contain_any
from stocktide.operators.messages import MESSAGE_POSITION, decode_messages
from stocktide.sources.file_stream import create_file_stream_reader
from stocktide.sources.tables import MESSAGE_SCHEMA

# Maps Kafka source columns to message schema columns.
_KAFKA_COLUMNS = {
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_time",
    "key": "msg_key",
    "value": "msg_value",
}


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package on the classpath.

    By default, each task publishes its own partition of the messages. ``keep_key_order`` repartitions by key
    first, which preserves per-key ordering at the cost of a shuffle. ``client`` holds additional Kafka
    properties, such as the ``client.id`` that a broker quota uses to throttle a replay.
    """

    servers: str
    name: str
    messages_per_batch: int | None = None
    keep_key_order: bool = False
    client: Mapping[str, str] = field(default_factory=dict)

    def read_options(self, from_latest: bool) -> dict[str, str]:
        """Return the Kafka source options. Starting offsets are ignored once a checkpoint exists."""
        rate_limit = (
            {"maxOffsetsPerTrigger": str(self.messages_per_batch)}
            if self.messages_per_batch
            else {}
        )
        starting_offsets = "latest" if from_latest else "earliest"
        return {
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            **rate_limit,
            **self._client_options(),
        }

    def write_options(self) -> dict[str, str]:
        """Return the Kafka sink options: wait for all in-sync replicas, and linger up to 5 ms to fill a batch."""
        producer_options = {"kafka.acks": "all", "kafka.linger.ms": "5"}
        return {"topic": self.name, **producer_options, **self._client_options()}

    def _client_options(self) -> dict[str, str]:
        return {
            f"kafka.{name}": value
            for name, value in {
                "bootstrap.servers": self.servers,
                **self.client,
            }.items()
        }

    def stream(self, spark: SparkSession, from_latest: bool = False) -> DataFrame:
        """Read the messages as a streaming DataFrame."""
        return from_kafka_records(
            spark.readStream.format("kafka")
            .options(**self.read_options(from_latest))
            .load()
        )

    def publish(self, messages: DataFrame, order: str) -> None:
        """Publish ``msg_key`` and ``msg_value``, sorted by ascending ``order`` within each task."""
        records = to_kafka_records(messages, order, self.keep_key_order)
        records.write.format("kafka").options(**self.write_options()).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message schema."""
    renamed = records.select(
        *(col(source).alias(target) for source, target in _KAFKA_COLUMNS.items())
    )
    return renamed.withColumn("msg_partition", col("msg_partition").cast("long"))


def to_kafka_records(
    messages: DataFrame, order: str, gather_keys: bool = False
) -> DataFrame:
    """Convert messages to rows for Spark's Kafka sink."""
    df = messages.repartition(_routing_hash(order)) if gather_keys else messages
    return df.sortWithinPartitions(order).select(
        col("msg_key").alias("key"), col("msg_value").alias("value")
    )


def _routing_hash(order: str) -> Column:
    """Hash the message key, falling back to the ``order`` column to distribute null keys."""
    return when(col("msg_key").isNull(), xxhash64(order)).otherwise(xxhash64("msg_key"))


@dataclass(frozen=True)
class FolderTopic:
    """A single-writer, directory-backed topic for backfills and for running without a broker."""

    path: str
    partitions: int = 6
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the messages as a streaming DataFrame, starting from the earliest file."""
        return (
            create_file_stream_reader(spark, self.files_per_batch)
            .schema(MESSAGE_SCHEMA)
            .parquet(self.path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all existing messages as a batch DataFrame."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def append(self, messages: DataFrame) -> None:
        """Append messages that already have a partition, offset and timestamp."""
        messages.select(*_KAFKA_COLUMNS.values()).write.mode("append").parquet(
            self.path
        )

    def publish(self, messages: DataFrame, order: str) -> None:
        """Publish ``msg_key`` and ``msg_value``, partitioned by key, with null keys spread across partitions.

        Offsets come from the unique values in ``order``, shifted past the last offset if the topic is not empty.
        """
        spark, offset_shift = messages.sparkSession, 0
        if SharedPath(spark, self.path).names():
            max_offset = self.read(spark).agg(F.max("msg_offset")).first()[0]
            if max_offset is not None:
                offset_shift = (
                    max_offset + 1 - (messages.agg(F.min(order)).first()[0] or 0)
                )
        metadata_columns = {
            "msg_partition": pmod(_routing_hash(order), lit(self.partitions)),
            "msg_offset": col(order).cast("long") + offset_shift,
            "msg_time": current_timestamp(),
        }
        self.append(messages.withColumns(metadata_columns))


Topic = KafkaTopic | FolderTopic


def stream_events(
    spark: SparkSession, topic: Topic, needed_types: Sequence[str] = ()
) -> DataFrame:
    """Stream events from the start of the topic, with each message's partition, offset and timestamp.

    If ``needed_types`` is given, most messages of other types are filtered out before decoding.
    """
    messages = topic.stream(spark)
    if needed_types:
        messages = messages.where(
            may_contain_any(col("msg_value").cast("string"), needed_types)
        )
    return decode_messages(messages, keep=(*MESSAGE_POSITION, "msg_time"))
