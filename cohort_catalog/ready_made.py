"""Discover the catalogue's predefined queries: the public `(spark, data_dir)` functions in its query modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "browse.queries",
    "cohort.queries",
    "history.queries",
    "jobs.queries",
    "learning.queries",
    "plans.queries",
    "plans.steps",
    "quality.queries",
    "sinks.queries",
    "sources.queries",
    "streaming.queries",
)


def discover_queries() -> dict[str, Query]:
    modules = [import_module(f"{__package__}.{name}") for name in QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
