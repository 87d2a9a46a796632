"""Column expressions shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    to_json,
    unhex,
    xxhash64,
)

from stocktide.functions.columns import as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(as_column(text), lit(""))


def content_key(text: Column | str, *qualifiers: Column | str) -> Column:
    """Hash the text and any ``qualifiers`` into a join or grouping key (SHA-256 truncated to 128 bits)."""
    prefix = (
        to_json(array(*(as_column(value).cast("string") for value in qualifiers)))
        if qualifiers
        else lit("")
    )
    return unhex(substring(sha2(concat(prefix, or_empty(text)), 256), 1, 32))


def deterministic_uniform(*values: Column | str) -> Column:
    """Hash the values to a pseudorandom number in [0, 1), so that task retries produce the same result."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(2**53)


def nulls_last(doc_id: Column | str, *tie_breakers: Column | str) -> Column:
    """Build a struct sort key that orders by id with nulls last. Its ``doc_id`` field holds the id."""
    doc_id = as_column(doc_id)
    return struct(
        doc_id.isNull().alias("missing"), doc_id.alias("doc_id"), *tie_breakers
    )


def pack_columns(docs: DataFrame, carry: Sequence[str] | None = None) -> Column:
    """Pack the ``carry`` columns (all by default) into a ``row`` struct to avoid collisions with temporary columns."""
    names = docs.columns if carry is None else carry
    return struct(*(col(f"`{name.replace('`', '``')}`") for name in names)).alias("row")


def unpack_columns(df: DataFrame, **outputs: Column | str) -> DataFrame:
    """Restore the columns packed by ``pack_columns`` and append ``outputs``, replacing any with the same name."""
    names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in outputs
    ]
    passthrough_columns = (col("row").getField(name).alias(name) for name in names)
    outputs_df = df.select(
        "row", *(as_column(value).alias(name) for name, value in outputs.items())
    )
    return outputs_df.select(*passthrough_columns, *outputs)
