"""Saved dashboard views: a time range with optional fulfillment center, region and SKU substring filters."""

from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    lower,
    replace,
    sequence,
    size,
    timestamp_micros,
    unix_date,
    unix_micros,
)

from stocktide.functions.columns import or_zero
from stocktide.functions.times import DAY, MINUTE, timestamp_literal, period_number
from stocktide.operators.events import timed
from stocktide.operators.joins import lookup_table

DEFAULT_LOOKBACK_MINUTES = 15

_MICROS_PER_MINUTE = MINUTE * 1_000_000
_MICROS_PER_DAY = DAY * 1_000_000


def create_single_view(
    spark: SparkSession,
    as_of: datetime,
    lookback_minutes: int = DEFAULT_LOOKBACK_MINUTES,
    fc_id: str | None = None,
    region: str | None = None,
    sku_search: str | None = None,
) -> DataFrame:
    """Create a single-row views DataFrame from ad hoc filters, with ``view_id`` 0."""
    string_filters = {"fc_id": fc_id, "region": region, "sku_search": sku_search}
    return spark.range(1, numPartitions=1).select(
        col("id").alias("view_id"),
        timestamp_literal(as_of).alias("as_of"),
        lit(lookback_minutes).alias("lookback_minutes"),
        *(
            lit(value).cast("string").alias(name)
            for name, value in string_filters.items()
        ),
    )


def within_last(minutes: Column | int) -> Column:
    """Return a predicate for ``Views.cover`` rows whose event time is less than ``minutes`` before the view's end."""
    return (
        unix_micros("event_time")
        > col("view_end") - lit(minutes).cast("long") * _MICROS_PER_MINUTE
    )


def _casefold(col_name: str) -> Column:
    # Capital sigma has two lowercase forms, depending on what follows it, so normalize them to one.
    return replace(lower(col_name), lit("ς"), lit("σ"))


def _view_day_numbers() -> Column:
    return sequence(
        *(
            period_number(timestamp_micros(bound), DAY)
            for bound in ("view_start", "view_end")
        )
    )


@dataclass(frozen=True)
class Views:
    """Dashboard views that can be applied in a single pass over the events.

    ``start_micros`` and ``end_micros`` bound the time ranges of all views. ``day_count`` is an upper bound
    on the number of (view, UTC day) pairs.
    """

    spans: DataFrame
    day_count: int
    start_micros: int
    end_micros: int

    @classmethod
    def of(cls, views_df: DataFrame) -> Self:
        """Create an instance from view definitions, computing their time ranges and overall bounds."""
        end_micros = unix_micros("as_of")
        spans = views_df.select(
            "view_id",
            "lookback_minutes",
            (
                end_micros
                - greatest(or_zero("lookback_minutes"), lit(0)) * _MICROS_PER_MINUTE
            ).alias("view_start"),
            end_micros.alias("view_end"),
            col("fc_id").alias("view_fc_id"),
            col("region").alias("view_region"),
            _casefold("sku_search").alias("view_search"),
        )
        agg_exprs = (
            F.sum(size(_view_day_numbers())),
            F.min("view_start"),
            F.max("view_end"),
        )
        return cls(spans, *spans.agg(*map(or_zero, agg_exprs)).first())

    def with_last_day(self) -> Self:
        """Return a copy with each view's time range extended back to cover at least 24 hours."""
        extended_start = least("view_start", col("view_end") - _MICROS_PER_DAY)
        spans = self.spans.withColumn("view_start", extended_start)
        return type(self)(
            spans,
            2 * self.day_count,
            self.start_micros - _MICROS_PER_DAY,
            self.end_micros,
        )

    def in_range(self) -> Column:
        """Return a predicate for event times within the overall time range of the views."""
        return unix_micros("event_time").between(self.start_micros + 1, self.end_micros)

    def on_dates(self) -> Column:
        """Return the ``in_range`` predicate at ``event_date`` granularity, for archive partition pruning."""
        return unix_date("event_date").between(
            self.start_micros // _MICROS_PER_DAY, self.end_micros // _MICROS_PER_DAY
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter rows to the overall time range of the views."""
        return timed(df).where(self.in_range())

    def cover(self, df: DataFrame) -> DataFrame:
        """Join each row to every view it matches, adding ``view_id``.

        A view's start is exclusive and its end is inclusive. Nulls never match an active filter, and the
        SKU search is a case-insensitive literal substring match.

        Views are exploded to one row per day they overlap. This allows an equi-join on the day, so each
        row is only compared with the views that overlap its day.
        """
        event_micros = unix_micros("event_time")

        def optional_filter(filter_col: str, condition: Column) -> Column:
            return col(filter_col).isNull() | condition

        join_condition = (
            (period_number("event_time", DAY) == col("view_day"))
            & (event_micros > col("view_start"))
            & (event_micros <= col("view_end"))
            & optional_filter("view_fc_id", col("fc_id") == col("view_fc_id"))
            & optional_filter("view_region", col("region") == col("view_region"))
            & optional_filter(
                "view_search", _casefold("sku_id").contains(col("view_search"))
            )
        )
        view_days_df = self.spans.withColumn("view_day", explode(_view_day_numbers()))
        return timed(df).join(
            lookup_table(view_days_df, self.day_count), join_condition
        )

    def complete(self, metrics_df: DataFrame, *count_cols: str) -> DataFrame:
        """Add a row for each view missing from ``metrics_df`` and fill nulls in ``count_cols`` with 0."""
        return (
            self.spans.select("view_id")
            .join(metrics_df, "view_id", "left")
            .fillna(0, list(count_cols))
        )
