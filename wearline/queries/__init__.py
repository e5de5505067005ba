"""Predefined queries over a directory of fleet tables.

Each query is a function of ``(spark, data_dir)``. If it can be expressed in SQL, a ``*_SQL`` constant next
to the function holds the DuckDB equivalent, and the tests compare their results. Queries that run a job
with file output write to a scratch directory and return the written data.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_sql_definition(query: Query) -> str | None:
    """Return the query's SQL equivalent, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
