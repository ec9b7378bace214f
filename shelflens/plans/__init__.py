"""Named queries: functions that take ``(spark, data_dir)`` and read a directory of the site's Parquet tables.

Queries that write tables or export files use scratch space. To persist their output, call the underlying job
with your own store or directory. Each ``<area>_sql`` module defines the same results in DuckDB SQL,
as an independent reference implementation for the tests.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

AREAS = (
    "words",
    "correlation",
    "ingest",
    "upkeep",
    "catalog",
    "readers",
    "related",
    "traffic",
    "streams",
    "estimates",
    "models",
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions of all area modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
