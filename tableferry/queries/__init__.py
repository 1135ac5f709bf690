"""Built-in jobs for migrating a billing system and for the database fleet it belongs to.

Each job takes a Spark session and the directory containing the :mod:`tableferry.queries.data`
tables, and returns a DataFrame. The input is read-only: jobs that write use a new working directory
under ``spark.checkpoint.dir``. Constants ending in ``_SQL`` hold the equivalent DuckDB queries.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def get_builtin_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all jobs in this package, keyed by name."""
    modules = (
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
