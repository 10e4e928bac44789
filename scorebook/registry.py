"""Registry of the queries that run on a data directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import cache
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

SEASON_PACKAGES = (
    "analytics",
    "history",
    "loads",
    "models",
    "plans",
    "quality",
    "ratings",
    "reports",
    "sketches",
    "sources",
    "steps",
    "streaming",
)


@cache
def all_queries() -> dict[str, Query]:
    """Return the public functions defined in each season package's ``queries`` module, keyed by name."""
    modules = (
        import_module(f"scorebook.{package}.queries") for package in SEASON_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
