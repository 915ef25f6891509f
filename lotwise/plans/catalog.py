"""Catalog of named queries and their SQL equivalents, used by the CLI and the tests."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from lotwise.plans import (
    book,
    holdings,
    market_data,
    models,
    performance,
    reports,
    steps,
    streams,
    valuation,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = [
    reports,
    holdings,
    market_data,
    valuation,
    performance,
    book,
    models,
    streams,
    steps,
]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent of `query`, or None if it has none."""
    return getattr(
        import_module(f"{query.__module__}_sql"), f"{query.__name__.upper()}_SQL", None
    )
