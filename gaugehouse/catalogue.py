"""Discovery of the named queries exposed by the CLI."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "plans.ingest",
    "plans.landing",
    "plans.warehouse",
    "plans.quality",
    "plans.gaps",
    "plans.audit",
    "plans.climate",
    "plans.estimates",
    "streaming",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each area's `queries` module, keyed by name.

    Each function takes `(spark, data_dir)`.
    """
    modules = (import_module(f"gaugehouse.{area}.queries") for area in AREAS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
