"""Catalog of predefined queries, keyed by name (e.g. ``reports.retention``)."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]
"""A function that takes a SparkSession and the directory containing the standard tables."""

_QUERY_PACKAGES = (
    "sources",
    "operators",
    "plans",
    "reports",
    "estimates",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by query name."""
    modules = {
        package: import_module(f"idcohort.{package}.queries")
        for package in _QUERY_PACKAGES
    }
    return {
        f"{package}.{name}": function
        for package, module in modules.items()
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
