"""Query registry, built from the public functions in each package's ``queries`` module."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sources",
    "feeds",
    "reports",
    "quality",
    "analysis",
    "matching",
    "models",
    "plans",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a session and a data directory, and returns a DataFrame."""
    modules = (import_module(f"grantbook.{package}.queries") for package in PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
