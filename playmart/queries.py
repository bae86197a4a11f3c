"""Discovery of the predefined queries, each of which takes a Spark session and a snapshot path."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "ingest",
    "quality",
    "matching",
    "maintenance",
    "analytics",
    "affinity",
    "streaming",
    "models",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of every package's `queries` module, keyed by name."""
    modules = (import_module(f"playmart.{package}.queries") for package in PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if not name.startswith("_")
        and getattr(member, "__module__", None) == module.__name__
    }
