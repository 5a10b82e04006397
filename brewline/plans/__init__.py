"""Named queries: end-to-end pipelines over a directory of input tables.

Each is a function ``(spark, data_dir) -> DataFrame`` in its package's ``queries`` module. Queries
that write tables also take ``output``, which defaults to a new directory in the shared workspace.
A ``.sql`` file of the same name defines the expected result in DuckDB SQL.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "jobs",
    "statistics",
    "lateness",
    "messages",
    "publishing",
    "tables",
    "quality",
    "sales",
    "customers",
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    modules = [
        import_module(f"{__name__}.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
