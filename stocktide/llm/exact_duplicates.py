"""Sort-based exact deduplication using only built-in Spark functions.

Normalized texts are range-partitioned by sampled splitters, Spark's external sort makes equal texts adjacent,
and each text is compared in full with the previous one. Equality is never determined by a hash.

A splitter is a text's byte prefix followed by hashes of the text and its id, so neither a common prefix nor
a text with millions of duplicates causes partition skew. Only texts sampled as splitters can span multiple
ranges; their runs are merged afterwards, again by comparing the full text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    lag,
    lpad,
    regexp_replace,
    row_number,
    rpad,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from stocktide.llm.rows import nulls_last, or_empty, pack_columns, unpack_columns
from stocktide.llm.splitters import Splitters
from stocktide.workspace import materialize

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_SPACING = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

_LEADING_BYTES = 24
_TEXT_DIGITS = 2 * _LEADING_BYTES + 16


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space."""
    return regexp_replace(or_empty(text), _SPACING, " ")


def find_exact_duplicates(
    docs: DataFrame, carry: Sequence[str] | None = None
) -> DataFrame:
    """Group rows whose texts are identical after ``normalize_whitespace``.

    Returns the ``carry`` columns (all by default), ``keep_id`` (the group's minimum id), ``group_size``,
    ``kept`` and ``text_sha256`` (of the normalized text). Exactly one row per group is marked ``kept``, even if
    several share the minimum id or all ids are null. Null and empty texts form one group.
    """
    splitters = Splitters.sample(
        docs.select("doc_id", "text"), _sort_key(normalize_whitespace("text"))
    )
    normalized_df = docs.select(
        pack_columns(docs, carry), "doc_id", normalize_whitespace("text").alias("text")
    )
    runs = materialize(_number_duplicate_runs(normalized_df, splitters), "sorted-runs")
    group_summary = coalesce("stitched", "run_summary")
    return unpack_columns(
        runs.join(_merge_boundary_runs(runs), ["range", "run"], "left"),
        keep_id=group_summary["first"]["doc_id"],
        group_size=group_summary["size"],
        kept=col("opens") & (group_summary["first"]["range"] == col("range")),
        text_sha256="text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as ``kept``, with their original columns."""
    packed_df = docs.select(pack_columns(docs), "doc_id", "text")
    return unpack_columns(find_exact_duplicates(packed_df, carry=["row"]).where("kept"))


def _hash_digits(value: Column | str) -> Column:
    return lpad(F.hex(xxhash64(value)), 16, "0")


def _sort_key(text: Column) -> Column:
    prefix = rpad(
        F.hex(substring(text.cast("binary"), 1, _LEADING_BYTES)),
        2 * _LEADING_BYTES,
        "0",
    )
    return concat(prefix, _hash_digits(text), _hash_digits("doc_id"))


def _number_duplicate_runs(rows: DataFrame, splitters: Splitters) -> DataFrame:
    """Number the runs of identical texts within each range and drop the ``text`` column.

    The text is retained as ``edge_text`` only on the first row of runs that may cross a range boundary.
    """
    text, range_id = col("text"), col("range")
    range_window = Window.partitionBy("range").orderBy("text", asc_nulls_last("doc_id"))
    run_window = Window.partitionBy("range", "run")
    bounds = (
        substring(splitters.at(index), 1, _TEXT_DIGITS)
        for index in (range_id - 1, range_id)
    )
    is_boundary = substring(_sort_key(text), 1, _TEXT_DIGITS).isin(*bounds)
    flagged_df = (
        rows.withColumn("range", splitters.range_of(_sort_key(text)))
        .select(
            "*",
            row_number().over(range_window).alias("place"),
            (~text.eqNullSafe(lag(text).over(range_window))).alias("opens"),
        )
        .withColumns(
            {
                "edge_text": when(col("opens") & is_boundary, text),
                "text_sha256": sha2(text, 256),
            }
        )
        .drop("text")
    )
    numbered_df = flagged_df.withColumn(
        "run", count_if("opens").over(Window.partitionBy("range").orderBy("place"))
    )
    first_doc = F.min(nulls_last("doc_id", "range")).over(run_window)
    run_size = count("*").over(run_window)
    return numbered_df.withColumn(
        "run_summary", struct(first_doc.alias("first"), run_size.alias("size"))
    ).drop("place")


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Return the merged group summary for each run at a range boundary (about two rows per range)."""
    group_summary = struct(
        F.min("run_summary.first").alias("first"),
        F.sum("run_summary.size").alias("size"),
    )
    return (
        runs.where(col("edge_text").isNotNull())
        .groupBy("edge_text")
        .agg(
            group_summary.alias("stitched"),
            collect_list(struct("range", "run")).alias("runs"),
        )
        .select(inline("runs"), "stitched")
        .hint("broadcast")
    )
