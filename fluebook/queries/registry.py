"""Discover the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fluebook.queries import analysis, dashboard, feeds, loads, models, streams, trends


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in (feeds, loads, models, dashboard, trends, analysis, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
