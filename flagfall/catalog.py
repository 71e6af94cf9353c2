"""Discovery of built-in queries, which take a SparkSession and a dataset directory, ``sf_dir``."""

import inspect
from collections.abc import Callable, Iterable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("shifts", "indicators", "audits", "activity", "models", "plans")


def discover_builtin_queries() -> dict[str, Query]:
    """Return the queries from each package's ``queries`` module, keyed by name."""
    return discover_queries(f"flagfall.{package}.queries" for package in _PACKAGES)


def discover_queries(modules: Iterable[str]) -> dict[str, Query]:
    """Return the public functions in ``modules`` that accept ``sf_dir``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(module), inspect.isfunction
        )
        if not name.startswith("_")
        and "sf_dir" in inspect.signature(function).parameters
    }
