"""Skew-tolerant window functions over ordered rows per key.

A standard window sends every row of a key to one task. A ``Timeline`` first samples the key columns.
If no key exceeds the average shuffle partition size, it uses a standard window. Otherwise it splits
hot keys into ordered slices at sampled split points, runs the window per slice, and merges in
carry-over values from the other slices. Carry-over values come from a map-side aggregate with one row
per slice, so the input rows are still shuffled only once. Sampling only affects load balancing: the
result is the same for any split points.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stocktide.functions.columns import as_column, or_zero
from stocktide.functions.steps import Transform
from stocktide.operators.joins import join_null_safe
from stocktide.settings import SLICE_ROWS, get_shuffle_partitions

IS_HOT_KEY_COL = "_heavy"
SLICE_COL = "_slice"

# Limits broadcast table size: one entry and at most two carry-over rows per split point.
MAX_SPLIT_POINTS = 200_000

_SLICES_PER_PARTITION = 4
_SLICES_PER_TASK = 200
_SAMPLES_PER_SLICE = 20
_SEED = 1

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing

_OverWindow = Callable[[Column, WindowSpec], Column]


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed so that it can be computed per slice.

    ``within`` runs over the rows of a slice. ``summary`` aggregates a slice to one value from the value
    and ordering columns, and ``across`` runs over a key's slice summaries. ``merge`` combines the
    ``within`` and ``across`` results.
    """

    value: Column
    within: _OverWindow
    summary: Callable[[Column, Column], Column]
    across: _OverWindow
    merge: Callable[[Column, Column], Column]


def _running_aggregate(
    agg_func: Callable[[Column], Column], frame_end: int
) -> _OverWindow:
    return lambda value, window: agg_func(value).over(
        window.rowsBetween(_START, frame_end)
    )


def running_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the cumulative sum through the current row, treating nulls as 0."""
    return WindowMeasure(
        or_zero(value),
        within=_running_aggregate(F.sum, 0),
        summary=lambda value, _: F.sum(value),
        across=_running_aggregate(F.sum, -1),
        merge=lambda slice_value, carry_value: slice_value + or_zero(carry_value),
    )


def preceding_max(value: Column | str) -> WindowMeasure:
    """Return a measure for the maximum value over all preceding rows."""
    return WindowMeasure(
        as_column(value),
        within=_running_aggregate(F.max, -1),
        summary=lambda value, _: F.max(value),
        across=_running_aggregate(F.max, -1),
        merge=greatest,
    )


def last_non_null(value: Column | str, *, before: bool = False) -> WindowMeasure:
    """Return a measure for the last non-null value so far, excluding the current row if ``before`` is set."""
    last = partial(F.last, ignorenulls=True)
    return WindowMeasure(
        as_column(value),
        within=_running_aggregate(last, -1 if before else 0),
        summary=lambda value, sort_key: max_by(
            value, when(value.isNotNull(), sort_key)
        ),
        across=_running_aggregate(last, -1),
        merge=coalesce,
    )


def next_value(value: Column | str) -> WindowMeasure:
    """Return a measure for the next row's value. ``value`` must never be null."""

    def lead(value: Column, window: WindowSpec) -> Column:
        return F.lead(value).over(window)

    return WindowMeasure(
        as_column(value), within=lead, summary=min_by, across=lead, merge=coalesce
    )


def aggregate_over_key(
    agg_func: Callable[[Column], Column], value: Column | str
) -> WindowMeasure:
    """Return a measure that applies ``sum``, ``min`` or ``max`` over all rows of a key."""
    return WindowMeasure(
        as_column(value),
        within=_running_aggregate(agg_func, _END),
        summary=lambda value, _: agg_func(value),
        across=_running_aggregate(agg_func, _END),
        merge=lambda slice_value, carry_value: coalesce(carry_value, slice_value),
    )


@dataclass(frozen=True)
class Timeline:
    """A DataFrame with a row ordering within each key. Create one with ``Timeline.of``.

    When ``sliced`` is true, ``frame`` has two extra columns: ``IS_HOT_KEY_COL`` flags the keys that were
    split, and ``SLICE_COL`` holds the ordered slice index within each key.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        max_key_rows: int | None = None,
    ) -> Self:
        """Create a timeline partitioned by ``keys`` and sorted ascending by ``order_by``. Null is a valid key.

        ``df`` is read more than once, so materialize it first if it is expensive to compute. Pass ``max_key_rows``
        if an upper bound on rows per key is known; sampling is skipped when that bound fits in one slice.
        """
        split_points = _compute_split_points(df, keys, order_by, max_key_rows)
        timeline_df = (
            df
            if split_points is None
            else _with_slice_index(df, keys, order_by, split_points)
        )
        return cls(
            timeline_df, tuple(keys), tuple(order_by), sliced=split_points is not None
        )

    @property
    def rows(self) -> DataFrame:
        """The current DataFrame without the internal slicing columns."""
        return self.frame.drop(IS_HOT_KEY_COL, SLICE_COL)

    def transform(self, func: Transform) -> Self:
        """Apply a transform that filters rows or adds columns, reusing the slices and any existing shuffle."""
        return replace(self, frame=func(self.frame))

    def where(self, condition: Column) -> Self:
        """Filter rows by ``condition``."""
        return replace(self, frame=self.frame.where(condition))

    def scan(self, **measures: WindowMeasure) -> Self:
        """Add one column per measure, named after its keyword argument."""
        partition_cols = (
            (*self.keys, IS_HOT_KEY_COL, SLICE_COL) if self.sliced else self.keys
        )
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        result_df = self.frame.withColumns(
            {name: m.within(m.value, window) for name, m in measures.items()}
        )
        if self.sliced:
            result_df = (
                join_null_safe(
                    result_df,
                    broadcast(self._carries(measures)),
                    partition_cols,
                    "left",
                )
                .withColumns(
                    {
                        name: m.merge(col(name), col(_carry_column_name(name)))
                        for name, m in measures.items()
                    }
                )
                .drop(*map(_carry_column_name, measures))
            )
        return replace(self, frame=result_df)

    def _carries(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        sort_key = struct(*self.order)
        slice_window = Window.partitionBy(*self.keys).orderBy(SLICE_COL)
        return (
            self.frame.where(IS_HOT_KEY_COL)
            .groupBy(*self.keys, IS_HOT_KEY_COL, SLICE_COL)
            .agg(
                *(
                    m.summary(m.value, sort_key).alias(_carry_column_name(name))
                    for name, m in measures.items()
                )
            )
            .withColumns(
                {
                    _carry_column_name(name): m.across(
                        col(_carry_column_name(name)), slice_window
                    )
                    for name, m in measures.items()
                }
            )
        )


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _compute_split_points(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_key_rows: int | None,
) -> pa.Table | None:
    """Return one row per hot key with its ascending split points, or ``None`` if slicing is unnecessary.

    Slicing is skipped when the largest key fits in a shuffle partition, or is small enough to run in one
    task without becoming a straggler. Key sizes are measured in sampled rows.
    """
    spark = df.sparkSession
    rows_per_slice = SLICE_ROWS.get(spark)
    num_partitions = get_shuffle_partitions(spark)
    if max_key_rows is not None and max_key_rows <= rows_per_slice:
        return None
    slice_samples = min(_SAMPLES_PER_SLICE, rows_per_slice)
    fraction = slice_samples / rows_per_slice
    key_hash = xxhash64(*keys).alias("_key")

    key_counts = df.select(key_hash).sample(fraction, _SEED).groupBy("_key").count()
    total_samples, max_key_samples = key_counts.agg(
        or_zero(F.sum("count")), or_zero(F.max("count"))
    ).first()
    straggler_threshold = min(
        total_samples / (2 * spark.sparkContext.defaultParallelism),
        _SLICES_PER_TASK * slice_samples,
    )
    if max_key_samples <= max(
        2 * slice_samples, total_samples / num_partitions, straggler_threshold
    ):
        return None

    num_slices = min(num_partitions * _SLICES_PER_PARTITION, MAX_SPLIT_POINTS // 2)
    sample_df = df.sample(
        fraction * min(1.0, slice_samples * num_slices / total_samples), _SEED
    ).select(key_hash, struct(*order_by).alias("_cut"))
    row_number = F.row_number().over(Window.partitionBy("_key").orderBy("_cut"))
    splits_df = (
        sample_df.withColumn("_place", row_number)
        .where(col("_place") % slice_samples == 0)
        .limit(MAX_SPLIT_POINTS)
    )
    return (
        splits_df.groupBy("_key")
        .agg(sort_array(collect_list("_cut")).alias("_cuts"))
        .toArrow()
        or None
    )


def _with_slice_index(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], split_points: pa.Table
) -> DataFrame:
    """Add the hot-key flag and the slice index, which is the number of split points at or before each row.

    The index is computed by a binary search unrolled into generated code.
    """
    max_splits = pc.max(pc.list_value_length(split_points["_cuts"])).as_py()
    key_splits = col("_cuts")
    slice_index = col(SLICE_COL)
    lookup_df = broadcast(df.sparkSession.createDataFrame(split_points))
    indexed_df = df.join(lookup_df, xxhash64(*keys) == col("_key"), "left").withColumn(
        SLICE_COL, lit(0)
    )
    for power in reversed(range(max_splits.bit_length())):
        candidate_index = slice_index + 2**power
        should_advance = get(key_splits, candidate_index - 1) <= struct(*order_by)
        indexed_df = indexed_df.withColumn(
            SLICE_COL, when(should_advance, candidate_index).otherwise(slice_index)
        )
    return indexed_df.select(
        *df.columns, key_splits.isNotNull().alias(IS_HOT_KEY_COL), SLICE_COL
    )
