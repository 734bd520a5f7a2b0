"""Detect anomalous minutes relative to each symbol's trading baseline."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    inline,
    lit,
    log,
    log1p,
    percentile_approx,
    signum,
    sqrt,
    struct,
    when,
    xxhash64,
)

from marketflow.analytics.records import (
    is_close_in_range,
    get_closed_candles,
    range_bps,
    signed_quantity,
    spread_bps,
    filter_valid_quotes,
    filter_valid_trades,
)
from marketflow.functions.columns import all_positive, all_not_null
from marketflow.functions.numbers import (
    BASIS_POINTS,
    DECIMAL_SCALE_FACTOR,
    double,
    ratio,
)
from marketflow.functions.time import MINUTE_MS, floor_time
from marketflow.operators.rows import union_all
from marketflow.operators.timeline import RunningAggregate, Timeline
from marketflow.session import materialize

MIN_HISTORY = 10

# The interdecile range (p90 - p10) of a normal distribution, in standard deviations.
_DECILE_SPAN = 2.563


@dataclass(frozen=True)
class Signal:
    """A per-minute metric and the anomaly labels for unusually high or low values."""

    name: str
    min_deviation: float
    when_high: str | None = None
    when_low: str | None = None


SIGNALS = (
    Signal("price_move", 2.0, when_high="pump", when_low="flash_fall"),
    Signal("price_range", 0.3, when_high="price_swing"),
    Signal("volume", 0.3, when_high="volume_surge"),
    Signal(
        "taker_pressure", 1.0, when_high="buying_pressure", when_low="selling_pressure"
    ),
    Signal("spread", 0.2, when_high="wide_spread"),
    Signal("quoted_size", 0.3, when_low="thin_book"),
    Signal("removed_share", 0.1, when_high="orders_pulled"),
)


def _aggregate_per_minute(
    df: DataFrame, time_col: str, **aggregates: Column
) -> DataFrame:
    minute = floor_time(time_col, MINUTE_MS).alias("minute_start")
    return df.groupBy("symbol", minute).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def compute_minute_signals(
    trades: DataFrame, quotes: DataFrame, diffs: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compute all signals per symbol and minute. Signals are null where their feed has no data.

    Sizes, ranges and spreads are log-transformed because they vary multiplicatively.
    """
    sides = (coalesce(side, array()) for side in ("bids", "asks"))
    levels = (
        diffs.where(all_not_null("symbol", "event_time"))
        .select("symbol", "event_time", inline(concat(*sides)))
        .where(all_positive("price") & (col("qty") >= 0))
    )
    feed_signals = [
        _aggregate_per_minute(
            get_closed_candles(updates, is_close_in_range() & all_positive("open")),
            "start_time",
            price_move=BASIS_POINTS * F.sum(log(ratio("close", "open"))),
            price_range=log1p(F.max(range_bps())),
        ),
        _aggregate_per_minute(
            filter_valid_trades(trades),
            "trade_time",
            volume=log(F.sum(double("quantity"))),
            taker_pressure=F.sum(signum(signed_quantity())) / sqrt(count("*")),
        ),
        _aggregate_per_minute(
            filter_valid_quotes(quotes),
            "arrival_time",
            spread=log(avg(spread_bps())),
            quoted_size=log(
                avg(double("best_bid_qty") + double("best_ask_qty"))
                + 1 / DECIMAL_SCALE_FACTOR
            ),
        ),
        # Smooth the denominator so minutes with only a few changes do not produce extreme ratios.
        _aggregate_per_minute(
            levels,
            "event_time",
            removed_share=count_if(col("qty") == 0) / (count("*") + 5),
        ),
    ]
    return (
        union_all(feed_signals)
        .groupBy("symbol", "minute_start")
        .agg(*(F.max(signal.name).alias(signal.name) for signal in SIGNALS))
    )


def score_minutes(signals: DataFrame) -> DataFrame:
    """Rank the minutes from ``compute_minute_signals`` by descending anomaly score.

    A symbol's baseline is the median and interdecile range of each signal, both robust to outliers.
    ``<signal>_z`` is the z-score against that baseline, or null if there is too little history.
    ``score`` is the L2 norm of the z-scores whose direction has an anomaly label, and ``reason`` is
    the label of the largest. Minutes with no z-scores get a null score and rank, and the reason
    ``short_history``.
    """
    signals = materialize(signals)
    baselines = materialize(
        signals.groupBy("symbol").agg(
            *(
                when(
                    count(signal.name) >= MIN_HISTORY,
                    percentile_approx(signal.name, [0.1, 0.5, 0.9]),
                ).alias(f"{signal.name}_normal")
                for signal in SIGNALS
            )
        )
    )
    z_scores, components = {}, []
    for signal in SIGNALS:
        p10, median, p90 = (col(f"{signal.name}_normal")[i] for i in range(3))
        robust_std = greatest((p90 - p10) / _DECILE_SPAN, lit(signal.min_deviation))
        z_scores[f"{signal.name}_z"] = (col(signal.name) - median) / robust_std
        for sign, reason in ((1, signal.when_high), (-1, signal.when_low)):
            if reason:
                excess = greatest(sign * col(f"{signal.name}_z"), lit(0.0))
                components.append(
                    struct(excess.alias("excess"), lit(reason).alias("reason"))
                )

    top_component = greatest(*components)
    standardized = signals.join(baselines, "symbol").withColumns(z_scores)
    has_z_score = coalesce(*z_scores).isNotNull()
    scored = (
        standardized.where(has_z_score)
        .withColumn(
            "score", sqrt(sum(component["excess"] ** 2 for component in components))
        )
        .withColumn(
            "reason", when(top_component["excess"] > 0, top_component["reason"])
        )
        .withColumns(
            {"calmness": -col("score"), "tiebreak": xxhash64("symbol", "minute_start")}
        )
    )
    ranked = Timeline.of(scored, [], ["calmness", "tiebreak"]).running(
        scored, rank_no=RunningAggregate.count()
    )
    unscored = standardized.where(~has_z_score).withColumn(
        "reason", lit("short_history")
    )
    columns = ["symbol", "minute_start", "rank_no", "score", "reason", *z_scores]
    return union_all([ranked, unscored]).select(*columns)
