"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crawlweave.queries import (
    batches,
    links,
    models,
    ranks,
    scheduling,
    search,
    staged,
    streams,
    upkeep,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            upkeep,
            batches,
            staged,
            links,
            ranks,
            search,
            scheduling,
            streams,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
