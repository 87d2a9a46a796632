"""Registry of named queries and their reference SQL."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession

from stocktide.plans import (
    archive,
    dashboard,
    exchange,
    fulfillment,
    live,
    metrics,
    predictions,
    quality,
    stock,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    metrics,
    dashboard,
    exchange,
    quality,
    stock,
    fulfillment,
    archive,
    live,
    predictions,
)


def get_named_queries() -> dict[str, Query]:
    """Return all named queries keyed by name, in module order."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or None if it has no SQL equivalent."""
    sql_module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(sql_module_name), query.__name__.upper(), None)
        if find_spec(sql_module_name)
        else None
    )
