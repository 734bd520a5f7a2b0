"""Least-squares aggregates that return null when a constant series makes them undefined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import avg, covar_pop, sqrt, try_divide, var_pop, when

from marketflow.functions.numbers import has_multiple_values


def slope(y: str, x: str) -> Column:
    """Return the slope of the least-squares regression of ``y`` on ``x``."""
    return when(has_multiple_values(x), try_divide(covar_pop(y, x), var_pop(x)))


def intercept(y: str, x: str) -> Column:
    """Return the intercept of the least-squares regression of ``y`` on ``x``."""
    return avg(y) - slope(y, x) * avg(x)


def correlation(y: str, x: str) -> Column:
    """Return the Pearson correlation coefficient."""
    stddev_product = sqrt(var_pop(x) * var_pop(y))
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(y, x), stddev_product),
    )
