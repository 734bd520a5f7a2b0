"""Arithmetic on prices and quantities: sums stay exact decimals, ratios become doubles."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide

from marketflow.functions.columns import ColumnOrName, to_column

BASIS_POINTS = 10_000
DECIMAL_SCALE_FACTOR = 10**8


def double(value: ColumnOrName) -> Column:
    """Cast ``value`` to double."""
    return to_column(value).cast("double")


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null for a zero denominator."""
    return try_divide(double(numerator), double(denominator))


def quotient(numerator: ColumnOrName, denominator: int | Column) -> Column:
    """Return the exact integer quotient of integers or decimals, truncated towards zero."""
    return call_function("div", to_column(numerator), lit(denominator))


def wide_divmod(numerator: Column, denominator: Column) -> tuple[Column, Column]:
    """Return the quotient and remainder of integer-valued decimals that may exceed 64 bits.

    Decimal division is many times slower than integer division, so it is only the fallback.
    """
    long_numerator = numerator.try_cast("bigint")
    long_denominator = denominator.try_cast("bigint")
    return (
        coalesce(
            quotient(long_numerator, long_denominator), quotient(numerator, denominator)
        ),
        coalesce(long_numerator % long_denominator, numerator % denominator),
    )


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum ``value``, returning 0 for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def has_multiple_values(value: ColumnOrName) -> Column:
    """Whether a group has at least two distinct values. Avoids the rounding error of a variance check."""
    return F.min(value) < F.max(value)


def to_unscaled(amount: ColumnOrName) -> Column:
    """A decimal(18,8) as a whole number of its smallest steps."""
    return (to_column(amount) * DECIMAL_SCALE_FACTOR).cast("bigint")


def from_unscaled(unscaled: ColumnOrName) -> Column:
    """Convert an unscaled integer to a decimal(28,8)."""
    step = lit(Decimal(1) / DECIMAL_SCALE_FACTOR)
    return (to_column(unscaled).cast("decimal(28,0)") * step).cast("decimal(28,8)")
