"""Ingest untrusted lines, loading valid records into a typed table and quarantining the rest."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from stocktide.operators.quality import VALID, validate_lines
from stocktide.schema import ARCHIVE_SCHEMA, SNAPSHOT_FIELDS
from stocktide.sources.snapshot_csv import ACCEPTED, parse_snapshot_lines

_LOADED = "loaded"
_QUARANTINED = "quarantined"


@dataclass(frozen=True)
class Intake:
    """The two output tables of a load. Together they contain every line that was not skipped.

    ``loaded`` has the typed columns and ``quarantined`` has the raw ``line_text``. Both include ``status``
    and the lineage columns.
    """

    loaded: DataFrame
    quarantined: DataFrame


def _write_load_result(
    validated_df: DataFrame, valid_status: str, typed_cols: Sequence[str], output: str
) -> Intake:
    """Write both tables in one pass, as the ``outcome=loaded`` and ``outcome=quarantined`` partitions of ``output``."""
    is_valid = col("status") == valid_status
    routed_df = validated_df.withColumns(
        {
            "outcome": when(is_valid, _LOADED).otherwise(_QUARANTINED),
            "line_text": when(~is_valid, col("line_text")),
            **{name: when(is_valid, col(name)) for name in typed_cols},
        }
    )
    routed_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("outcome").parquet(output)
    written_df = validated_df.sparkSession.read.schema(routed_df.schema).parquet(output)
    return Intake(
        loaded=written_df.where(col("outcome") == _LOADED).drop("outcome", "line_text"),
        quarantined=written_df.where(col("outcome") == _QUARANTINED).drop(
            "outcome", *typed_cols
        ),
    )


def load_event_lines(lines: DataFrame, centers: DataFrame, output: str) -> Intake:
    """Validate JSON event lines against the schema and center list and load them, overwriting any previous load."""
    return _write_load_result(
        validate_lines(lines, centers), VALID, ARCHIVE_SCHEMA.names, output
    )


def load_snapshot_lines(lines: DataFrame, output: str) -> Intake:
    """Validate and load CSV stock snapshot lines, overwriting any previous load."""
    return _write_load_result(
        parse_snapshot_lines(lines), ACCEPTED, SNAPSHOT_FIELDS, output
    )
