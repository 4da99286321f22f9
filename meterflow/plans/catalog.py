"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterflow.plans import (
    archive,
    dashboards,
    ingest,
    live,
    log,
    models,
    preparation,
    recordings,
    statistics,
    tracks,
    traffic,
)

_MODULES = (
    preparation,
    recordings,
    ingest,
    log,
    archive,
    statistics,
    dashboards,
    tracks,
    traffic,
    live,
    models,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
