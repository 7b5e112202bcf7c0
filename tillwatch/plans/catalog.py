"""Catalog of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans import (
    evaluation,
    fraud,
    lake,
    metrics,
    quality,
    retrieval,
    serving,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            lake,
            metrics,
            fraud,
            quality,
            training,
            evaluation,
            serving,
            retrieval,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
