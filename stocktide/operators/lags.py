"""Allocation lag statistics for order lines that had sufficient stock."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log1p

from stocktide.functions.aggregates import sum_columns
from stocktide.functions.columns import sum_if
from stocktide.functions.ratios import WIDE_INTEGER
from stocktide.functions.steps import Transform
from stocktide.functions.times import MINUTE
from stocktide.operators.crowded_orders import SkewedOrders
from stocktide.operators.joins import join_null_safe, lookup_table
from stocktide.operators.quantiles import compute_weighted_quantiles
from stocktide.workspace import materialize


@dataclass(frozen=True)
class Lags:
    """Lags between order lines and allocations, as returned by ``operators.matches.Matches.lags``.

    ``listed`` holds the line columns, ``lag`` in whole seconds (null if the line has no timestamp) and the number
    of ``pairs`` each row represents. ``crowded`` holds the skewed ids, which have too many pairs to enumerate.
    """

    listed: DataFrame
    crowded: SkewedOrders | None

    def transform(self, func: Transform) -> Self:
        """Apply ``func`` to the order lines. It may add columns, filter or replicate rows using only line columns."""
        return type(self)(
            func(self.listed), self.crowded and self.crowded.transform(func)
        )

    def grouped(self, keys: Sequence[str]) -> Self:
        """Pre-aggregate the lags by ``keys``, dropping the other line columns."""
        listed = self.listed.groupBy(*keys, "lag").agg(*sum_columns("pairs"))
        return type(self)(listed, self.crowded and self.crowded.grouped(keys))

    def summary(self, keys: Sequence[str], quantiles: Mapping[str, float]) -> DataFrame:
        """Compute ``pair_count``, ``timed_count``, ``lag_total`` and exact quantiles per key, with lags in seconds."""
        lags = self.grouped(keys)
        if not lags.crowded:
            return _summarize_listed_lags(lags.listed, keys, quantiles)
        # Only groups containing a skewed order id need the quantile search.
        skewed = lags.crowded.transform(
            lambda lines: materialize(lines, "crowded-lines")
        )
        groups = lookup_table(skewed.lines.select(*keys).distinct())
        listed = materialize(lags.listed, "lags")
        skewed_stats = skewed.summary(
            join_null_safe(listed, groups, keys, "semi"), keys, quantiles
        )
        return skewed_stats.unionByName(
            _summarize_listed_lags(
                join_null_safe(listed, groups, keys, "anti"), keys, quantiles
            )
        )

    def minute_bins(self, keys: Sequence[str], width: int = 1) -> DataFrame:
        """Return ``pair_count`` per key and ``lag_bin_minutes``, using left-closed bins of ``width`` minutes."""
        minute_counts = self.listed.where(col("lag").isNotNull()).select(
            *keys, floor(col("lag") / MINUTE).alias("minute"), "pairs"
        )
        if self.crowded:
            minute_counts = minute_counts.unionByName(
                self.crowded.grouped(keys).minutes(keys)
            )
        bin_start = (floor(col("minute") / width) * width).alias("lag_bin_minutes")
        return minute_counts.groupBy(*keys, bin_start).agg(
            F.sum("pairs").alias("pair_count")
        )

    def log_sums(self, keys: Sequence[str]) -> DataFrame:
        """Aggregate non-negative lags per key into ``pairs`` and ``log_total``, the sum of ln(1 + lag)."""
        log_lags = self.listed.where(col("lag") >= 0).select(
            *keys, "pairs", (log1p("lag") * col("pairs")).alias("log_total")
        )
        if self.crowded:
            log_lags = log_lags.unionByName(self.crowded.grouped(keys).logs(keys))
        return log_lags.groupBy(*keys).agg(*sum_columns("pairs", "log_total"))


def _summarize_listed_lags(
    listed: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    return compute_weighted_quantiles(
        listed,
        keys,
        "lag",
        "pairs",
        quantiles,
        F.sum("pairs").alias("pair_count"),
        sum_if(col("lag").isNotNull(), "pairs").alias("timed_count"),
        F.sum(col("lag").cast(WIDE_INTEGER) * col("pairs")).alias("lag_total"),
    )
