"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, expr, transform

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def all_not_null(*names: str) -> Column:
    """Return true where none of the named columns is null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in names))


def all_positive(*names: str) -> Column:
    """Return true where all the named columns are greater than zero."""
    return expr(" AND ".join(f"{name} > 0" for name in names))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]
