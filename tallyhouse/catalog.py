"""Catalog of built-in queries. Each takes a SparkSession and a directory of Parquet extracts."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_MODULES = (
    "sources.queries",
    "loads.queries",
    "marts.queries",
    "plans.queries",
    "quality.queries",
    "reports.queries",
    "analytics.queries",
    "views.selections",
    "views.matches",
    "views.totals",
    "views.values",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    modules = (import_module(f"tallyhouse.{name}") for name in QUERY_MODULES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
