"""Common entry point for all batch sources."""

from pyspark.sql import DataFrame, SparkSession

from stocktide.errors import InvalidArgumentError
from stocktide.schema import POSITION_REGION_KEY, QUANTITY_FIELDS
from stocktide.sources.archive import read_archive
from stocktide.sources.jsonl import read_jsonl
from stocktide.sources.tables import read_log
from stocktide.workspace import materialize, row_position_hash

SOURCES = {"jsonl": read_jsonl, "archive": read_archive, "table": read_log}

_ANALYSIS_COLUMNS = (
    "event_type",
    "event_time",
    "event_date",
    *POSITION_REGION_KEY,
    "order_id",
    *QUANTITY_FIELDS,
)


def read_source(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Read all event fields from JSON Lines files, a raw archive or an event table."""
    if source not in SOURCES:
        raise InvalidArgumentError(
            f"There is no source {source!r}; choose from {', '.join(SOURCES)}."
        )
    return SOURCES[source](spark, path)


def load_events(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Load events with ``read_source`` and select the columns used by metrics and dashboard panels.

    JSON is parsed once and materialized to a scratch table to keep repeated scans cheap. JSON Lines files
    and archives have no log order, so their ``event_seq`` is only a row identifier.
    """
    events = read_source(spark, source, path)
    if source == "table":
        return events.select("event_seq", *_ANALYSIS_COLUMNS)
    if source == "jsonl":
        events = materialize(events.select(*_ANALYSIS_COLUMNS), "events")
    return events.select(row_position_hash().alias("event_seq"), *_ANALYSIS_COLUMNS)
