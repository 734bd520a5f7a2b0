"""Epoch-millisecond arithmetic. All functions use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, date_from_unix_date, lit, lpad, pmod

from marketflow.functions.columns import ColumnOrName, to_column
from marketflow.functions.numbers import quotient

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def floor_time(millis: ColumnOrName, width_ms: int | Column) -> Column:
    """Round ``millis`` down to the start of its half-open, epoch-aligned bucket."""
    return to_column(millis) - pmod(to_column(millis), lit(width_ms))


def time_of_day(millis: ColumnOrName) -> Column:
    """Return the milliseconds since midnight."""
    return pmod(to_column(millis), lit(DAY_MS))


def utc_date(millis: ColumnOrName) -> Column:
    """Return the UTC date, or null if it is outside the supported date range."""
    return date_from_unix_date(
        quotient(floor_time(millis, DAY_MS), DAY_MS).try_cast("int")
    )


def iso_text(millis: ColumnOrName) -> Column:
    """Format ``millis`` as an ISO 8601 string, such as ``2025-03-04T05:06:07.089Z``.

    Uses integer arithmetic because ``date_format`` depends on the session time zone.
    """
    millis_of_day = time_of_day(millis)

    def format_component(unit_ms: int, modulus: int, width: int) -> Column:
        return lpad(
            (quotient(millis_of_day, unit_ms) % modulus).cast("string"), width, "0"
        )

    return concat(
        utc_date(millis).cast("string"),
        lit("T"),
        format_component(HOUR_MS, 24, 2),
        lit(":"),
        format_component(MINUTE_MS, 60, 2),
        lit(":"),
        format_component(SECOND_MS, 60, 2),
        lit("."),
        format_component(1, 1000, 3),
        lit("Z"),
    )
