"""Array and string column expressions built from native Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    get,
    length,
    lit,
    log2,
    regexp_replace,
    sequence,
    size,
    transform,
    when,
)

from marketflow.functions.columns import let


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using an associative ``combine`` function.

    Each pass doubles the stride. Appending to an accumulator would take quadratic time.
    """

    def apply_scan_pass(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(get(acc, i - stride), x)).otherwise(
                x
            ),
        )

    def get_stride_exponents(array: Column) -> Column:
        return sequence(lit(0), log2(size(array) + 1).cast("int"))

    return let(
        values,
        lambda array: aggregate(get_stride_exponents(array), array, apply_scan_pass),
    )


def count_matching_chars(text: Column, character_class: str) -> Column:
    """Count the code points in ``text`` that match a regex character class."""
    return (
        length(text) - length(regexp_replace(text, f"{character_class}+", ""))
    ).cast("long")
