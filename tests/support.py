"""Test helpers for building small inputs and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stocktide import settings
from stocktide.operators.events import with_event_time
from stocktide.sources.tables import MESSAGE_SCHEMA, TABLE_SCHEMAS
from stocktide.sources.topic import FolderTopic

START_TIME = datetime(2025, 3, 1, 10, tzinfo=UTC)

TINY_TASK_CONF = {
    settings.SLICE_ROWS.key: 2,
    settings.TILE_ROWS.key: 1,
    settings.GROUP_ROWS.key: 3,
    settings.BROADCAST_ROWS.key: 1,
}


@contextmanager
def configured(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in reversed(previous_values.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def at(seconds: float) -> datetime:
    """Return ``START_TIME`` plus the given number of seconds."""
    return START_TIME + timedelta(seconds=seconds)


def event(event_type: str | None, seconds: float | None, **fields: object) -> dict:
    """Build an event for SKU A at fulfillment center F1. If ``seconds`` is None, its timestamp is unparseable."""
    event_ts = "unknown" if seconds is None else at(seconds).isoformat()
    return {
        "event_type": event_type,
        "event_ts": event_ts,
        "sku_id": "A",
        "fc_id": "F1",
        "region": "WEST",
        **fields,
    }


def make_arrow_table(records: Iterable[dict], schema: StructType | str) -> pa.Table:
    """Build an Arrow table from dicts, filling missing fields with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def frame(
    spark: SparkSession, records: Iterable[dict], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from dicts, filling missing fields with null."""
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def make_event_log(
    spark: SparkSession, events: Iterable[dict], first_seq: int = 1
) -> DataFrame:
    """Build an event log DataFrame, assigning ``event_seq`` in input order."""
    records = (
        {"event_seq": seq, **fields} for seq, fields in enumerate(events, first_seq)
    )
    return with_event_time(frame(spark, records, TABLE_SCHEMAS["inventory_events"]))


def make_centers_df(spark: SparkSession, region_by_fc: Mapping[str, str]) -> DataFrame:
    """Build a fulfillment centers DataFrame from a mapping of ``fc_id`` to region."""
    records = (
        {"fc_id": fc_id, "region": region} for fc_id, region in region_by_fc.items()
    )
    return frame(spark, records, TABLE_SCHEMAS["fulfillment_centers"])


class TopicProducer:
    """Publishes events to a single partition of a directory-backed ``topic``, with increasing offsets."""

    def __init__(self, spark: SparkSession, folder: Path):
        folder.mkdir()
        self.topic = FolderTopic(str(folder))
        self._spark = spark
        self._offsets = count()

    def send(self, *events: dict, sent: float = 10**6) -> None:
        """Publish one message per event, each timestamped ``sent`` seconds after ``START_TIME``."""
        metadata = {"msg_partition": 0, "msg_time": at(sent)}
        messages = [
            {
                **metadata,
                "msg_offset": next(self._offsets),
                "msg_value": json.dumps(e).encode(),
            }
            for e in events
        ]
        self.topic.append(frame(self._spark, messages, MESSAGE_SCHEMA).coalesce(1))


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = checkpoint_dir / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@contextmanager
def recorded_events(
    spark: SparkSession, folder: Path, *kinds: str
) -> Iterator[list[dict]]:
    """Record Spark's event log to ``folder``. On exit, the yielded list is filled with events matching ``kinds``."""
    folder.mkdir()
    jvm, sc, events = spark._jvm, spark._jsc.sc(), []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield events
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open() as log_file:
        events.extend(
            entry
            for entry in map(json.loads, log_file)
            if entry["Event"].endswith(kinds)
        )


def get_task_metrics(
    task_end_events: Iterable[dict], metric_group: str, metric_name: str
) -> list[int]:
    """Extract one metric from each ``TaskEnd`` event captured by ``recorded_events``."""
    return [task["Task Metrics"][metric_group][metric_name] for task in task_end_events]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Capturing ``explain`` output would interleave plans from concurrent threads."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, float(f"{value:.9g}") if isinstance(value, float) else value)
        for value in row
    )


def collect_in_order(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order and normalizing timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(
                map(_normalize_value, table[name].to_pylist())
                for name in columns or table.column_names
            )
        )
    )


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows from ``collect_in_order``, sorted with nulls last."""
    return sorted(collect_in_order(result, *columns), key=_sort_key)


def collect_records(result: DataFrame | pa.Table) -> list[Row]:
    """Collect sorted rows as ``Row`` objects with named fields."""
    column_names = (
        result.columns if isinstance(result, DataFrame) else result.column_names
    )
    return [Row(*column_names)(*values) for values in rows(result)]


def _values_match(got: object, wanted: object) -> bool:
    both_floats = isinstance(got, float) and isinstance(wanted, float)
    return math.isclose(got, wanted, rel_tol=1e-12) if both_floats else got == wanted


def assert_rows_equal(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, counting duplicates and comparing floats with a small tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert get_column_types(actual) == get_column_types(
        expected
    ), f"{get_column_types(actual)} != {get_column_types(expected)}"
    assert_rows_equal(collect_in_order(actual), collect_in_order(expected))
