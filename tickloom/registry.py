"""Registry of built-in queries. Each takes `(spark, data_dir)` and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "plans.snapshots.queries",
    "plans.prices.queries",
    "plans.history.queries",
    "plans.curves.queries",
    "plans.factors.queries",
    "plans.exchanges.queries",
    "plans.feeds.queries",
    "models.queries",
    "plans.snapshots.steps",
    "plans.history.steps",
)


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions by name, excluding the shared `load_` helpers."""
    modules = [import_module(f"{__package__}.{name}") for name in _QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith(("_", "load_"))
    }
