"""Range partitioning on sampled boundaries, exposed as a column for use in windows and joins."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    get,
    lit,
    row_number,
    split,
    struct,
    substring,
    when,
)

from stocktide.settings import get_shuffle_partitions

# Ranges are hash-partitioned, so using several per partition reduces skew.
_RANGES_PER_PARTITION = 8
_MAX_RANGES = 50_000
_SAMPLES_PER_RANGE = 10
_SPLITTER_DIGITS = 128


@dataclass(frozen=True)
class Splitters:
    """Sorted range boundaries. Keys are hex strings, which sort in the same order as the bytes they encode."""

    keys: tuple[str, ...]

    @classmethod
    def sample(cls, df: DataFrame, key: Column) -> Self:
        """Choose boundaries for roughly equal-sized ranges. The sample size is bounded by the number of ranges."""
        sample_size = (
            min(
                get_shuffle_partitions(df.sparkSession) * _RANGES_PER_PARTITION,
                _MAX_RANGES,
            )
            * _SAMPLES_PER_RANGE
        )
        sample_df = df.sample(
            sample_size / max(df.count(), sample_size), seed=1
        ).select(substring(key, 1, _SPLITTER_DIGITS))
        sorted_keys = sorted(row[0] for row in sample_df.collect())
        return cls(
            tuple(dict.fromkeys(sorted_keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]))
        )

    def at(self, index: Column) -> Column:
        """Return the upper boundary of range ``index``, or null if the index is out of bounds."""
        return get(split(lit(",".join(self.keys) or None).cast("string"), ","), index)

    def range_of(self, key: Column) -> Column:
        """Find the range index of ``key`` (the number of boundaries at or below it) by binary search."""

        def search_step(state: Column, step: Column) -> Column:
            candidate = state["passed"] + step
            return when(
                self.at(candidate - 1) <= state["key"],
                state.withField("passed", candidate),
            ).otherwise(state)

        steps = lit([2**power for power in range(len(self.keys).bit_length(), -1, -1)])
        return aggregate(
            steps, struct(key.alias("key"), lit(0).alias("passed")), search_step
        )["passed"]


def with_rank(df: DataFrame, col_name: str) -> DataFrame:
    """Add a zero-based ``rank`` by ``col_name`` in code point order, nulls last, without a global window."""
    key = coalesce(F.hex(col_name), lit("FF"))
    bucketed_df = df.withColumn("range", Splitters.sample(df, key).range_of(key))
    running_total, offsets = 0, []
    for index, count in sorted(bucketed_df.groupBy("range").count().collect()):
        offsets += [running_total] * (index + 1 - len(offsets))
        running_total += count
    offset = get(split(lit(",".join(map(str, offsets))), ","), "range").cast("long")
    local_rank = row_number().over(Window.partitionBy("range").orderBy(key)) - 1
    return bucketed_df.select(*df.columns, (offset + local_rank).alias("rank"))
