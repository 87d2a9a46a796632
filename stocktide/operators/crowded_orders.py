"""Exact lag metrics for skewed order ids with too many events to enumerate line-allocation pairs.

Both sides are pre-aggregated to counts per second, and all metrics are computed from those counts. The cost
then scales with the number of lines and the length of the event log, rather than lines times allocations.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    explode,
    floor,
    inline,
    lit,
    log1p,
    pandas_udf,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from stocktide.functions import kernels
from stocktide.functions.aggregates import sum_columns
from stocktide.functions.columns import sum_if
from stocktide.functions.ratios import WIDE_INTEGER, integer_divide
from stocktide.functions.steps import Transform
from stocktide.functions.stock import is_type
from stocktide.functions.times import DAY, MINUTE
from stocktide.operators.joins import join_null_safe, lookup_table
from stocktide.operators.quantiles import to_exact_fraction
from stocktide.operators.timeline import Timeline, running_sum
from stocktide.schema import ALLOCATED, ORDER_CREATED
from stocktide.settings import HOT_KEY_TIMESTAMPS, get_shuffle_partitions
from stocktide.workspace import materialize

# Number of candidate lags evaluated per group in each pass of the distributed quantile search.
_PROBES = 32

# Above this many pairs of non-empty seconds, cross-correlating two days as arrays is cheaper than exploding them.
_DENSE_PAIRS = 50_000


@dataclass(frozen=True)
class SkewedOrders:
    """Order line and allocation counts per ``order_id`` and ``second`` for skewed order ids.

    ``lines`` holds the order line counts along with the line columns. ``moments`` holds the ``allocations``
    count for every second in which an id has any event, so its size is an upper bound on any group of lines.
    """

    lines: DataFrame
    moments: DataFrame

    @classmethod
    def of(cls, events: DataFrame, weight_col: str | None = None) -> Self:
        """Build the counts from the order lines and allocations of skewed ids. ``events`` is read multiple times.

        For pre-aggregated input, ``weight_col`` names the column with the number of events per row.
        """
        weight = (col(weight_col) if weight_col else lit(1)).cast("long")
        rows = events.withColumn("second", unix_seconds("event_time"))
        allocations = F.sum(when(is_type(ALLOCATED), weight).otherwise(0)).alias(
            "allocations"
        )
        return cls(
            lines=rows.where(is_type(ORDER_CREATED)).withColumn("lines", weight),
            moments=rows.where(col("second").isNotNull())
            .groupBy("order_id", "second")
            .agg(allocations),
        )

    def transform(self, func: Transform) -> Self:
        """Apply ``func`` to the order lines."""
        return replace(self, lines=func(self.lines))

    def grouped(self, keys: Sequence[str]) -> Self:
        """Sum the line counts by ``keys``, ``order_id`` and ``second``."""
        return replace(
            self,
            lines=self.lines.groupBy(*keys, "order_id", "second").agg(
                *sum_columns("lines")
            ),
        )

    def summary(
        self,
        listed_lags: DataFrame,
        keys: Sequence[str],
        quantiles: Mapping[str, float],
    ) -> DataFrame:
        """Compute ``Lags.summary`` over the skewed orders and ``listed_lags`` combined.

        A line's pair count up to a given lag is its order's cumulative allocation count at that offset, so
        quantiles are found by searching over candidate lags. If ``moments`` is small enough to broadcast, each
        task searches its own groups; otherwise each batch of candidates takes a distributed pass.
        """
        spark = listed_lags.sparkSession
        lines, allocation_counts = self._including(listed_lags, keys)
        fractions = {
            name: to_exact_fraction(quantile) for name, quantile in quantiles.items()
        }
        allocation_counts = materialize(allocation_counts, "moments")
        if allocation_counts.count() > HOT_KEY_TIMESTAMPS.get(spark):
            return _search_quantiles(
                materialize(lines, "lines"), allocation_counts, keys, fractions
            )

        arrow_table = allocation_counts.toArrow()
        index = spark.sparkContext.broadcast(kernels.AllocationIndex(arrow_table))

        def append_quantiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return kernels.append_lag_quantiles(keys, fractions, index.value, batches)

        schema = lines.withColumns(
            {name: lit(None).cast("long") for name in fractions}
        ).schema
        with_quantiles = (
            lines.repartition(*keys)
            .sortWithinPartitions(*keys)
            .mapInArrow(append_quantiles, schema)
        )
        order_stats = lookup_table(
            _aggregate_per_order(allocation_counts),
            rows=len(arrow_table["order_id"].unique()),
        )
        return _aggregate_totals(
            with_quantiles,
            order_stats,
            keys,
            *(F.min(name).alias(name) for name in fractions),
        )

    def minutes(self, keys: Sequence[str]) -> DataFrame:
        """Return partial ``pairs`` counts by ``keys`` and whole ``minute`` of lag, for the caller to sum."""
        count_pairs = pandas_udf(
            kernels.per_row(kernels.count_by_minute_of_lag), "array<bigint>"
        )
        counts = count_pairs(
            "line_seconds", "line_counts", "allocation_seconds", "allocation_counts"
        )
        minute = (col("days_apart") - 1) * (DAY // MINUTE) + col("place")
        dense, sparse = _split_by_density(self._day_pairs(keys), keys)
        return (
            dense.select(
                *keys, "days_apart", posexplode(counts).alias("place", "pairs")
            )
            .where(col("pairs") > 0)
            .select(*keys, minute.alias("minute"), "pairs")
            .union(
                sparse.select(
                    *keys, floor(col("lag") / MINUTE), col("lines") * col("allocations")
                )
            )
        )

    def logs(self, keys: Sequence[str]) -> DataFrame:
        """Return partial ``pairs`` and ``log_total`` of non-negative lags by ``keys``, for the caller to sum."""
        input_cols = (
            "days_apart",
            "line_seconds",
            "allocation_seconds",
            "allocation_counts",
        )
        later_counts = pandas_udf(
            kernels.per_row(kernels.count_later), "array<bigint>"
        )(*input_cols)
        log_sums = pandas_udf(kernels.per_row(kernels.sum_log_lags), "array<double>")(
            *input_cols
        )
        day_pairs = self.grouped([])._day_pairs([]).where(col("days_apart") >= 0)
        dense, sparse = _split_by_density(day_pairs, ["order_id"])
        sparse_log_sum = log1p("lag") * col("allocations")
        per_second = (
            dense.withColumns({"later": later_counts, "logs": log_sums})
            .select(
                "order_id",
                "line_day",
                inline(arrays_zip("line_seconds", "later", "logs")),
            )
            .where(col("later") > 0)
            .select(
                "order_id",
                (col("line_day") * DAY + col("line_seconds")).alias("second"),
                "later",
                "logs",
            )
            .union(
                sparse.where(col("lag") >= 0).select(
                    "order_id", "second", "allocations", sparse_log_sum
                )
            )
            .groupBy("order_id", "second")
            .agg(*sum_columns("later", "logs"))
        )
        line_count = col("lines")
        return self.lines.join(
            lookup_table(materialize(per_second, "logs")), ["order_id", "second"]
        ).select(
            *keys,
            (line_count * col("later")).alias("pairs"),
            (line_count * col("logs")).alias("log_total"),
        )

    def _including(
        self, listed_lags: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return ``lines`` and ``moments`` extended with ``listed_lags``.

        Each lag becomes a synthetic line at second ``-lag`` under a null id with one allocation at second 0.
        """
        null_id = lit(None).cast("string").alias("order_id")
        lag_lines = listed_lags.select(
            *keys, null_id, (-col("lag")).alias("second"), col("pairs").alias("lines")
        )
        allocation = listed_lags.sparkSession.range(1, numPartitions=1).select(
            null_id, lit(0), lit(1)
        )
        return self.lines.unionByName(lag_lines), self.moments.union(allocation)

    def _day_pairs(self, keys: Sequence[str]) -> DataFrame:
        """Pair each order's line days with its allocation days. A day's arrays hold at most 86,400 entries."""
        line_days = _group_by_day(
            self.lines.where(col("second").isNotNull()), [*keys, "order_id"], "line"
        )
        allocation_days = _group_by_day(
            self.moments.where(col("allocations") > 0), ["order_id"], "allocation"
        )
        return (
            line_days.join(allocation_days.hint("merge"), "order_id")
            .withColumn("days_apart", col("allocation_day") - col("line_day"))
            .repartition(
                get_shuffle_partitions(self.lines.sparkSession),
                *keys,
                "order_id",
                "line_day",
                "days_apart",
            )
        )


def _split_by_density(
    day_pairs: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return dense day pairs unchanged, and sparse ones exploded into pairs of seconds with their ``lag``."""
    is_dense = (
        size("line_seconds").cast("long") * size("allocation_seconds") > _DENSE_PAIRS
    )
    lines, allocations = (
        arrays_zip(f"{side}_seconds", f"{side}_counts")
        for side in ("line", "allocation")
    )
    second = (col("line_day") * DAY + col("ordered")).alias("second")
    lag = (col("days_apart") * DAY + col("allocated") - col("ordered")).alias("lag")
    sparse = (
        day_pairs.where(~is_dense)
        .select("*", inline(lines).alias("ordered", "lines"))
        .select("*", inline(allocations).alias("allocated", "allocations"))
    )
    return day_pairs.where(is_dense), sparse.select(
        *keys, second, lag, "lines", "allocations"
    )


def _group_by_day(counts: DataFrame, keys: Sequence[str], side: str) -> DataFrame:
    entry = struct(
        pmod("second", lit(DAY)).alias("second"), col(f"{side}s").alias("count")
    )
    return (
        counts.groupBy(*keys, floor(col("second") / DAY).alias(f"{side}_day"))
        .agg(collect_list(entry).alias("entries"))
        .withColumns(
            {
                f"{side}_seconds": col("entries.second"),
                f"{side}_counts": col("entries.count"),
            }
        )
        .drop("entries")
    )


def _aggregate_per_order(allocation_counts: DataFrame) -> DataFrame:
    return (
        allocation_counts.where(col("allocations") > 0)
        .groupBy("order_id")
        .agg(
            *sum_columns("allocations"),
            F.sum(col("second").cast(WIDE_INTEGER) * col("allocations")).alias(
                "second_total"
            ),
            F.min("second").alias("first_second"),
            F.max("second").alias("last_second"),
        )
    )


def _aggregate_totals(
    lines: DataFrame, order_stats: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate ``pair_count``, ``timed_count``, ``lag_total`` and any ``extra_aggs`` by ``keys``."""
    pair_count = col("lines") * col("allocations")
    line_lag_sum = col("second_total") - col("second").cast(WIDE_INTEGER) * col(
        "allocations"
    )
    return (
        join_null_safe(lines, order_stats, ["order_id"])
        .groupBy(*keys)
        .agg(
            F.sum(pair_count).alias("pair_count"),
            sum_if(col("second").isNotNull(), pair_count).alias("timed_count"),
            F.sum(line_lag_sum * col("lines")).alias("lag_total"),
            *extra_aggs,
        )
    )


def _search_quantiles(
    lines: DataFrame,
    allocation_counts: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return ``_aggregate_totals`` plus quantiles, narrowing each ``low`` to ``high`` lag range until it converges."""
    low = F.min(col("first_second") - col("second")).alias("low")
    high = F.max(col("last_second") - col("second")).alias("high")
    totals = materialize(
        _aggregate_totals(
            lines,
            lookup_table(_aggregate_per_order(allocation_counts)),
            keys,
            low,
            high,
        ),
        "totals",
    )

    def build_target_rank(name: str, quantile: Fraction) -> Column:
        scaled = col("timed_count").cast(WIDE_INTEGER) * quantile.numerator + (
            quantile.denominator - 1
        )
        return struct(
            lit(name).alias("name"),
            integer_divide(scaled, quantile.denominator).alias("rank"),
        )

    target_ranks = inline(
        array(
            *(build_target_rank(name, quantile) for name, quantile in quantiles.items())
        )
    )
    ranges = totals.where(col("timed_count") > 0).select(
        *keys, target_ranks, "low", "high"
    )
    while not ranges.where(col("low") < col("high")).isEmpty():
        ranges = materialize(
            _narrow_search_ranges(ranges, lines, allocation_counts, keys), "searches"
        )
    quantile_values = ranges.groupBy(*keys).pivot("name", list(quantiles)).min("low")
    return join_null_safe(totals.drop("low", "high"), quantile_values, keys, "left")


def _narrow_search_ranges(
    ranges: DataFrame,
    lines: DataFrame,
    allocation_counts: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Split each range into equal intervals and keep the first whose cumulative pair count reaches the target rank."""
    step = col("step")
    probe = col("probe")
    search_keys = [*keys, "name", "rank"]
    probes = (
        join_null_safe(
            lines.where(col("second").isNotNull()), lookup_table(ranges), keys
        )
        .withColumn("step", integer_divide(col("high") - col("low"), _PROBES) + 1)
        .withColumn("probe", explode(sequence("low", "high", step)))
        .withColumn("second", col("second") + probe + step - 1)
    )
    # Allocations have a null tiebreaker, so they sort before probes in the same second.
    combined = probes.withColumn("tie", xxhash64(*search_keys)).unionByName(
        allocation_counts, allowMissingColumns=True
    )
    return (
        Timeline.of(combined, ["order_id"], ["second", "tie"])
        .scan(reached=running_sum("allocations"))
        .rows.where(probe.isNotNull())
        .groupBy(*search_keys, step, probe)
        .agg(F.sum(col("lines") * col("reached")).alias("pairs"))
        .where(col("pairs") >= col("rank"))
        .groupBy(*search_keys)
        .agg(F.min(probe).alias("low"), F.min(probe + step - 1).alias("high"))
    )
