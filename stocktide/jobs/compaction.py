"""Compact the small files that frequent loads create in the raw archive."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, pmod, when, xxhash64

from stocktide.errors import InvalidArgumentError
from stocktide.files import SharedPath
from stocktide.operators.joins import frozen_lookup, join_null_safe
from stocktide.schema import ARCHIVE_SCHEMA
from stocktide.settings import TASK_ROWS, default_settings, estimate_task_count
from stocktide.sources.archive import PARTITION_COLUMNS, archive_path, read_archive
from stocktide.workspace import scratch_scope

ROWS_PER_FILE = 5_000_000

# A task writing fewer files than this uses concurrent writers. Otherwise Spark sorts the task's rows first.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def compact_archive(
    spark: SparkSession, root: str, target_root: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Incrementally copy the archive to ``target_root``, with the same layout and about ``rows_per_file`` rows per file.

    Each copied row records its source file and row index, and only dates with uncopied rows are written. A date is
    overwritten from the source, or appended to if some of its source files have since been pruned. Only rows still
    in the source are ever overwritten, so an interrupted compaction loses no data and is safe to rerun.
    """
    target_path = archive_path(target_root)
    if SharedPath(spark, target_path).overlaps(SharedPath(spark, archive_path(root))):
        raise InvalidArgumentError("An archive cannot be compacted into itself.")
    lineage_cols = {
        "source_file": col("_metadata.file_name"),
        "source_row": col("_metadata.row_index"),
    }
    archive = read_archive(spark, root).withColumns(lineage_cols)

    def write_compacted(df: DataFrame, mode: str) -> None:
        with scratch_scope(), default_settings(spark, _CONCURRENT_WRITER_CONF):
            writer = (
                _repartition_for_output(df, rows_per_file)
                .write.mode(mode)
                .option("partitionOverwriteMode", "dynamic")
            )
            writer.partitionBy(*PARTITION_COLUMNS).parquet(target_path)

    if not SharedPath(spark, target_path).exists():
        write_compacted(archive, "overwrite")
        return
    compacted = spark.read.schema(
        f"{ARCHIVE_SCHEMA.toDDL()}, source_file string, source_row long"
    ).parquet(target_path)
    overwrite_dates, append_dates = _find_stale_dates(archive, compacted)
    if append_dates:
        source_df, target_df = (
            df.where(_event_date_in(append_dates)) for df in (archive, compacted)
        )
        write_compacted(
            join_null_safe(
                source_df,
                target_df.select(*PARTITION_COLUMNS, *lineage_cols),
                [*PARTITION_COLUMNS, *lineage_cols],
                "anti",
            ),
            "append",
        )
    if overwrite_dates:
        write_compacted(archive.where(_event_date_in(overwrite_dates)), "overwrite")


def _repartition_for_output(archive: DataFrame, rows_per_file: int) -> DataFrame:
    """Salt and shuffle each table partition into one bucket per output file.

    The salt is a hash of the source file and row index, so duplicate events are also spread evenly.
    The task count scales with the row count. Large partitions get separate tasks from small ones, so that those
    tasks write few files and avoid a sort.
    """
    spark = archive.sparkSession
    partition_sizes = frozen_lookup(
        archive.groupBy(*PARTITION_COLUMNS).agg(count("*").alias("rows"))
    )
    if partition_sizes is None:
        return archive
    total_rows = partition_sizes.agg(F.sum("rows")).first()[0]
    num_tasks = max(estimate_task_count(spark, total_rows), total_rows // rows_per_file)
    salt = pmod(
        xxhash64("source_file", "source_row"), ceil(col("rows") / rows_per_file)
    )
    task_offset = when(col("rows") > TASK_ROWS.get(spark), 0).otherwise(num_tasks)
    task_id = task_offset + pmod(
        F.hash(*PARTITION_COLUMNS) + salt, lit(num_tasks)
    ).cast("int")
    return (
        join_null_safe(archive, partition_sizes, PARTITION_COLUMNS)
        .repartitionById(2 * num_tasks, task_id)
        .select(*archive.columns)
    )


def _find_stale_dates(
    archive: DataFrame, compacted: DataFrame
) -> tuple[list[date | None], list[date | None]]:
    """Return the dates with uncopied rows, split into those with all source files intact and those with some pruned."""
    file_key = [*PARTITION_COLUMNS, "source_file"]
    row_deltas = archive.select(*file_key, lit(1).alias("rows")).union(
        compacted.select(*file_key, lit(-1))
    )
    deltas_by_date = (
        row_deltas.groupBy(*file_key)
        .agg(F.sum("rows").alias("lacking"))
        .groupBy("event_date")
    )
    stale_dates = (
        deltas_by_date.agg(F.max("lacking").alias("most"), F.min("lacking"))
        .where(col("most") > 0)
        .collect()
    )
    return [day for day, _, min_delta in stale_dates if min_delta >= 0], [
        day for day, _, min_delta in stale_dates if min_delta < 0
    ]


def _event_date_in(dates: list[date | None]) -> Column:
    return col("event_date").isin(dates) | (
        col("event_date").isNull() & lit(None in dates)
    )
