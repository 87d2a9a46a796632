"""Read and write inventory snapshots as CSV with a header, comma delimiters and quotes escaped by doubling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    when,
)

from stocktide.functions.columns import any_of, pushdown_barrier
from stocktide.schema import SNAPSHOT_FIELDS, SNAPSHOT_SCHEMA, STOCK_FIELDS

ACCEPTED = "accepted"
HEADER = ",".join(SNAPSHOT_FIELDS)

# Multiline CSV files are not splittable on read, so limit the size of exported files.
_ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Match a quoted field or an unquoted field with no leading quote. Possessive quantifiers prevent backtracking.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def write_snapshot_csv(snapshots: DataFrame, path: str) -> None:
    """Write inventory snapshots with a header in every file, overwriting any existing output."""
    options = {**_CSV_OPTIONS, "header": "true", "maxRecordsPerFile": _ROWS_PER_FILE}
    snapshots.select(*SNAPSHOT_FIELDS).write.mode("overwrite").options(**options).csv(
        path
    )


def read_snapshot_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a well-formed CSV export, including multiline fields. Empty strings are read as null."""
    return (
        spark.read.schema(SNAPSHOT_SCHEMA)
        .options(**_CSV_OPTIONS, header="true", multiLine="true")
        .csv(path)
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_snapshot_lines(lines: DataFrame) -> DataFrame:
    """Parse one untrusted CSV record per ``line_text``, adding a ``status`` and the eight typed snapshot columns.

    Empty lines and headers are skipped wherever they appear. The status is accepted, bad_quotes,
    wrong_field_count or bad_quantity. Spark's CSV reader implicitly closes unterminated quotes, so it
    cannot distinguish these cases.
    """
    text, record = col("line_text"), col("record")
    trimmed = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    records = lines.withColumn("record", pushdown_barrier(trimmed)).where(
        ~record.isin("", HEADER)
    )
    fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_FIELD_PATTERN}),")
    )
    parsed = records.withColumn("fields", pushdown_barrier(fields)).withColumns(
        {
            name: _unquote(get("fields", index))
            for index, name in enumerate(SNAPSHOT_FIELDS)
        }
    )
    quantities = {
        name: when(col(name).rlike(_INTEGER_PATTERN), col(name).try_cast("int"))
        for name in STOCK_FIELDS
    }
    status = (
        when(array_join("fields", ",") != record, "bad_quotes")
        .when(size("fields") != len(SNAPSHOT_FIELDS), "wrong_field_count")
        .when(
            any_of(
                col(name).isNotNull() & qty.isNull() for name, qty in quantities.items()
            ),
            "bad_quantity",
        )
        .otherwise(ACCEPTED)
    )
    return parsed.withColumns({"status": status, **quantities}).select(
        *lines.columns, "status", *SNAPSHOT_FIELDS
    )
