"""Read and write events in JSON Lines format."""

from pyspark.sql import DataFrame, SparkSession

from stocktide.functions.json_text import WRITE_OPTIONS, is_blank
from stocktide.operators.events import decode_events
from stocktide.schema import EVENT_FIELDS
from stocktide.sources.text import read_lines, stream_lines


def decode_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse each non-blank ``line_text`` into one row with the ``keep`` columns followed by the event fields.

    Uses the same decoder as topic messages. Spark's JSON reader would expand a top-level array into
    multiple events and accept trailing text after the closing brace.
    """
    return decode_events(lines.where(~is_blank("line_text")), "line_text", keep)


def read_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read events from JSON Lines files. A malformed line produces a row of nulls instead of failing the job."""
    return decode_lines(read_lines(spark, path))


def stream_jsonl(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream events from a directory of JSON Lines files, reading whole files in each micro-batch."""
    return decode_lines(stream_lines(spark, path, files_per_batch))


def write_jsonl(events: DataFrame, path: str) -> None:
    """Write events with all twelve fields on every line, overwriting any existing output."""
    events.select(*EVENT_FIELDS).write.mode("overwrite").options(**WRITE_OPTIONS).json(
        path
    )
