"""Discover queries: the public ``(spark, data_dir)`` functions in each ``queries`` module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_PACKAGES = (
    *("plans", "ingest", "panel", "quality", "reports", "restatements"),
    *("trends", "peers", "sketches", "streaming", "models"),
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = (
        importlib.import_module(f"finpanel.{package}.queries") for package in _PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
