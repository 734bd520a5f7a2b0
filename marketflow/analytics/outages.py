"""Detect feed-wide gaps and classify them as feed outages or capture pauses.

Time is counted in *live seconds*, those in which any feed delivered data. A pause between captures has
none, regardless of its duration. A feed active in a fraction ``p`` of live seconds misses ``n`` in a row
by chance with probability ``(1 - p) ** n``, which determines a per-feed gap threshold.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)

from marketflow.functions.columns import all_not_null
from marketflow.functions.time import SECOND_MS, floor_time
from marketflow.operators.rows import union_all
from marketflow.operators.timeline import RunningAggregate, Timeline
from marketflow.session import materialize
from marketflow.sources.dataset import HISTORY_TABLES

_MAX_TIMESTAMP = 2**63 - 1


def detect_outages(
    histories: Mapping[str, DataFrame],
    min_seconds: int = 10,
    significance: float = 1e-9,
) -> DataFrame:
    """Return feed gaps of at least ``min_seconds`` whose probability is at most ``significance``.

    ``histories`` maps the names in ``dataset.HISTORY_TABLES`` to their DataFrames. ``kind`` is ``outage``
    if other feeds stayed active (``missed_seconds``) for at least the feed's threshold, and ``pause`` if
    they were also inactive for that long. ``stopped_at`` is null for a feed that started late, and
    ``resumed_at`` is null for one that has not resumed.
    """
    active_seconds = union_all(
        _get_active_seconds(table, df) for table, df in histories.items()
    )
    feeds_agg = collect_list(struct("table_name", "first", "last")).alias("feeds")
    live_seconds = materialize(active_seconds.groupBy("second").agg(feeds_agg))
    live_count = live_seconds.count()
    active_counts = dict(
        live_seconds.select(inline("feeds")).groupBy("table_name").count().collect()
    )

    def compute_threshold(table: str) -> int:
        rate = active_counts.get(table, 0) / (live_count + 1)
        return (
            max(min_seconds, math.ceil(math.log(significance) / math.log1p(-rate)))
            if rate
            else min_seconds
        )

    timeline = Timeline.of(live_seconds, [], ["second"])
    ticks = timeline.running(live_seconds, tick=RunningAggregate.count()).select(
        "second", "tick", inline("feeds")
    )
    end_sentinels = live_seconds.sparkSession.range(1).select(
        explode(lit(list(histories))).alias("table_name"),
        lit(_MAX_TIMESTAMP).alias("second"),
        lit(live_count + 1).alias("tick"),
    )
    gaps = timeline.per("table_name").running(
        materialize(union_all([ticks, end_sentinels])),
        stopped_at=RunningAggregate.max("last").before(),
        stopped_tick=RunningAggregate.max("tick").before(),
    )

    gap_ms = col("first") - col("stopped_at")
    missed = col("tick") - coalesce("stopped_tick", lit(0)) - 1
    thresholds = map_from_arrays(
        lit(list(histories)), lit([compute_threshold(table) for table in histories])
    )
    threshold = thresholds[col("table_name")]
    kind = when(missed >= threshold, "outage").when(
        gap_ms >= (missed + threshold) * SECOND_MS, "pause"
    )
    return gaps.select(
        "table_name",
        "stopped_at",
        col("first").alias("resumed_at"),
        gap_ms.alias("silence_ms"),
        missed.alias("missed_seconds"),
        kind.alias("kind"),
    ).where(all_not_null("kind"))


def _get_active_seconds(table: str, df: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` timestamp of each ``second`` in which the feed delivered data."""
    if time_col := HISTORY_TABLES[table].time_column:
        time_bounds = _with_time_bounds(df.where(all_not_null(time_col)), time_col)
    else:
        time_bounds = _drop_stale_quotes(df)
    return (
        time_bounds.groupBy("second")
        .agg(*_time_bound_aggregates())
        .withColumn("table_name", lit(table))
    )


def _drop_stale_quotes(quotes: DataFrame) -> DataFrame:
    """Return time bounds for the seconds in which a symbol's highest update ID advanced.

    Quotes only have an arrival time, so stale, out-of-order quotes would otherwise mask an outage.
    """
    arrivals = _with_time_bounds(
        quotes.where(all_not_null("symbol", "update_id")), "arrival_time"
    )
    max_update_id = F.max("update_id").alias("newest")
    per_second = materialize(
        arrivals.groupBy("symbol", "second").agg(
            max_update_id, *_time_bound_aggregates()
        )
    )
    timeline = Timeline.of(per_second, ["symbol"], ["second"])
    with_previous_max = timeline.running(
        per_second, seen=RunningAggregate.max("newest").before()
    )
    return with_previous_max.where("seen IS NULL OR newest > seen")


def _with_time_bounds(df: DataFrame, time_col: str) -> DataFrame:
    timestamp = col(time_col)
    return df.withColumns(
        {
            "second": floor_time(timestamp, SECOND_MS),
            "first": timestamp,
            "last": timestamp,
        }
    )


def _time_bound_aggregates() -> list[Column]:
    return [F.min("first").alias("first"), F.max("last").alias("last")]
