"""Read and write text files with one row per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id

from stocktide.operators.joins import lookup_table
from stocktide.operators.timeline import Timeline, running_sum
from stocktide.sources.file_stream import create_file_stream_reader
from stocktide.workspace import materialize

# Split on line feeds only, leaving carriage returns to the format-specific parser.
_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def _select_line_columns(raw_lines: DataFrame) -> DataFrame:
    return raw_lines.select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("line_text")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name`` and ``line_text`` for every line in a file, glob or directory tree."""
    return _select_line_columns(spark.read.options(**_READ_OPTIONS).text(path))


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from a directory with the same columns as ``read_lines``, processing each file once."""
    return _select_line_columns(
        create_file_stream_reader(spark, files_per_batch)
        .options(**_READ_OPTIONS)
        .text(path)
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as in ``read_lines``, adding a sequential, 1-based ``line_id`` across files in name order.

    To avoid shuffling the lines, each task numbers its own file split and offsets come from a running sum of
    split sizes. The per-task IDs are materialized first so that task retries cannot change them.
    """
    split_key = ["file_name", "split_start"]
    raw_lines = spark.read.options(**_READ_OPTIONS).text(path)
    lines = raw_lines.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("task_number"),
        col("value").alias("line_text"),
    )
    lines = materialize(lines, "lines")
    split_stats = lines.groupBy(*split_key).agg(
        count("*").alias("size"), F.max("task_number").alias("last_number")
    )
    materialized_stats = materialize(split_stats.withColumn("input", lit(0)), "splits")
    end_offsets = (
        Timeline.of(materialized_stats, ["input"], split_key)
        .scan(last_line=running_sum("size"))
        .rows
    )
    line_id = col("last_line") - col("last_number") + col("task_number")
    return lines.join(lookup_table(end_offsets), split_key).select(
        line_id.alias("line_id"), "file_name", "line_text"
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write lines as text files partitioned by ``file_name``."""
    lines.select("file_name", "line_text").write.mode("append").partitionBy(
        "file_name"
    ).text(path)
