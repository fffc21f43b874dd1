"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from callsift.queries import (
    dashboard,
    drift,
    estimates,
    evaluation,
    features,
    intake,
    investigation,
    scoring,
    training,
)

_QUERY_MODULES = (
    intake,
    features,
    scoring,
    training,
    evaluation,
    drift,
    dashboard,
    investigation,
    estimates,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
