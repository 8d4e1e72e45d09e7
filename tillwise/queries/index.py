"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwise.queries import (
    anomalies,
    campaigns,
    customers,
    demand,
    loads,
    metrics,
    products,
    quality,
    sales,
    streams,
)

QUERY_MODULES = (
    sales,
    customers,
    products,
    demand,
    anomalies,
    campaigns,
    quality,
    loads,
    metrics,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in ``QUERY_MODULES``, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
