"""Exact percentiles computed without moving all of a key's values to one partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from marketflow.functions.numbers import quotient
from marketflow.operators.timeline import SLICE_COLUMN, Timeline


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    weight: str | None = None,
) -> DataFrame:
    """Compute exact percentiles, with one row per key and one column per entry in ``percentiles``.

    Uses the nearest-rank method: percentile p of n ascending values is the value at 1-based rank
    ceil(p * n / 100). Each row counts ``weight`` times, or once by default. Keys and values must not be null.

    Duplicate values are pre-aggregated before the shuffle. Counts per slice of the value range then
    identify the slices containing the target ranks, and only those slices are sorted.
    """
    timeline = Timeline.of(df, keys, [value_col])
    frequency = F.sum(weight) if weight else count("*")
    histogram = timeline.sliced(
        df.groupBy(*keys, value_col).agg(frequency.alias("_copies"))
    )

    key_window = Window.partitionBy(*keys)
    slice_counts = histogram.groupBy(*keys, SLICE_COLUMN).agg(
        F.sum("_copies").alias("_size")
    )
    slice_offset = F.sum("_size").over(key_window.orderBy(SLICE_COLUMN)) - col("_size")
    local_ranks = {
        name: quotient(F.sum("_size").over(key_window) * percentile + 99, 100)
        - slice_offset
        for name, percentile in percentiles.items()
    }
    target_slices = slice_counts.withColumns(
        {
            name: when(rank.between(1, col("_size")), rank)
            for name, rank in local_ranks.items()
        }
    ).where(coalesce(*percentiles).isNotNull())

    ranked = histogram.join(target_slices, [*keys, SLICE_COLUMN]).withColumn(
        "_reached", F.sum("_copies").over(timeline.window())
    )
    return ranked.groupBy(*keys).agg(
        *(
            F.min(when(col("_reached") >= col(name), col(value_col))).alias(name)
            for name in percentiles
        )
    )
