"""General-purpose column helpers."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, when


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to block predicate pushdown. Use it as a top-level column.

    Spark pushes a filter through a projection by inlining the projected expression, so a parse
    would be re-evaluated for each predicate on its result. Filters on a generator's output cannot
    be pushed down, while filters on other columns still reach the scan.
    """
    return explode(array(value))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def or_zero(value: Column | str) -> Column:
    """Cast a quantity to long to avoid arithmetic overflow, and replace null with 0."""
    return coalesce(as_column(value).cast("long"), lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over rows matching ``condition``, returning 0 if none match."""
    return or_zero(F.sum(when(condition, as_column(value))))
