"""Discovery of named queries: the public functions in each package's ``queries`` module."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame

_PACKAGES = (
    "sources",
    "models",
    "plans",
    "quality",
    "reports",
    "streaming",
    "network",
    "learning",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries keyed by name. Each takes a SparkSession and the raw table directory."""
    modules = [import_module(f"forgeboard.{package}.queries") for package in _PACKAGES]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
