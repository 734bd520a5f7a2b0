"""Predefined jobs over a dataset directory, each a function of ``(spark, data_dir)``.

A plan reads the dataset's tables, applies the library with its standard parameters and returns a
DataFrame. Plans that write output use a new directory under ``spark.checkpoint.dir``. If a plan can be
expressed in SQL, ``sql/<plan>.sql`` holds the equivalent DuckDB query, and the tests compare the results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return every public function defined in this package's modules, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def plan_sql(name: str) -> str | None:
    """Return a plan's equivalent DuckDB query, if any. The query expects views named after the tables."""
    sql_file = resources.files(__name__) / "sql" / f"{name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
