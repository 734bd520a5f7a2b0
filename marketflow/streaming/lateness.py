"""Late data handling that is independent of micro-batch boundaries.

Spark's standard watermark trails the maximum event time seen. Whether it drops a row then depends on
batch boundaries, and one future-dated event would cause all subsequent rows to be dropped. Here a
row is late if it arrived too long after its own event time, and the watermark tracks arrival time
instead. On a stream in arrival order, it never drops an on-time row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, timestamp_millis

from marketflow.functions.time import MINUTE_MS
from marketflow.sources.replay import END_OF_STREAM_MS

ALLOWED_LATENESS_MS = 2 * MINUTE_MS


def arrived_within(time_column: str, lateness_ms: int) -> Column:
    """Return a predicate for rows that reached the broker at most ``lateness_ms`` after ``time_column``."""
    return col("arrival_time") - lateness_ms <= col(time_column)


@dataclass(frozen=True)
class Lateness:
    """The allowed lateness of a row and the tolerance for rows read out of arrival order.

    ``disorder_ms`` is for brokers whose partitions are consumed at different rates. It only delays results.
    """

    allowed_ms: int = ALLOWED_LATENESS_MS
    disorder_ms: int = 0

    def admit(self, stream: DataFrame, is_valid: Column, time_column: str) -> DataFrame:
        """Return on-time rows matching ``is_valid``, with ``time_column`` as watermarked column ``event``."""
        is_on_time = arrived_within(time_column, self.allowed_ms) & (
            col(time_column) < END_OF_STREAM_MS
        )
        is_end_marker = col("arrival_time") == END_OF_STREAM_MS
        # Windowing adds a null filter that Spark pushes below the watermark. The end-of-stream marker
        # must pass that filter to advance the watermark, so it is given an event time.
        watermarked = (
            stream.where((is_valid & is_on_time) | is_end_marker)
            .withColumns(
                {
                    "event": timestamp_millis(coalesce(time_column, "arrival_time")),
                    "clock": timestamp_millis("arrival_time"),
                }
            )
            .withWatermark(
                "clock", f"{self.allowed_ms + self.disorder_ms + 1} milliseconds"
            )
        )
        # Stateful operators apply the watermark to whichever column carries its metadata.
        return (
            watermarked.where(col("clock") < timestamp_millis(lit(END_OF_STREAM_MS)))
            .withMetadata("event", watermarked.schema["clock"].metadata)
            .drop("clock")
        )
