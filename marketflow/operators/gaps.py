"""Gap detection for time series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketflow.functions.time import floor_time
from marketflow.operators.timeline import RunningAggregate, Timeline


def find_gaps(df: DataFrame, timeline: Timeline, threshold: int) -> DataFrame:
    """Return the keys, ``start``, ``end`` and ``length`` of each gap longer than ``threshold``.

    The timeline must be ordered by a single column. No such gap fits inside a bucket of width
    ``threshold``, so only each bucket's first and last timestamps are shuffled.
    """
    (time_col,) = timeline.order
    buckets = df.groupBy(
        *timeline.keys, floor_time(time_col, threshold).alias("bucket")
    ).agg(F.min(time_col).alias(time_col), F.max(time_col).alias("last"))
    length = (col(time_col) - col("start")).alias("length")
    return (
        timeline.running(buckets, start=RunningAggregate.max("last").before())
        .select(*timeline.keys, "start", col(time_col).alias("end"), length)
        .where(col("length") > threshold)
    )
