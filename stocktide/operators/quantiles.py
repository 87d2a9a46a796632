"""Exact quantiles computed from value counts."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from stocktide.errors import InvalidArgumentError


def to_exact_fraction(quantile: float) -> Fraction:
    """Convert a quantile's decimal representation to a fraction to avoid floating-point error in its rank."""
    if not 0 < quantile <= 1:
        raise InvalidArgumentError(
            f"A quantile lies above 0 and up to 1, not at {quantile}"
        )
    return Fraction(str(quantile))


def compute_weighted_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute, per key, the value at rank ``ceil(q * n)`` for each named quantile, plus any ``extra_aggs``.

    ``counts`` is a histogram, so each window partition holds a key's distinct values rather than its raw
    rows. Null values are not ranked.
    """
    weight = when(col(value_col).isNotNull(), col(weight_col))
    window = Window.partitionBy(*keys).orderBy(value_col)
    cumulative = counts.withColumns(
        {
            "_rank": F.sum(weight).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_size": F.sum(weight).over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )

    def build_quantile_agg(quantile: float) -> Column:
        fraction = to_exact_fraction(quantile)
        reaches_rank = (
            col("_rank") * fraction.denominator >= col("_size") * fraction.numerator
        )
        return F.min(when(reaches_rank, col(value_col)))

    return cumulative.groupBy(*keys).agg(
        *(build_quantile_agg(q).alias(name) for name, q in quantiles.items()),
        *extra_aggs,
    )
