"""Backtest trading strategies on each symbol's closed one-minute candles."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    inline,
    lag,
    least,
    lit,
    log,
    map_from_arrays,
    max_by,
    min_by,
    row_number,
    when,
    xxhash64,
)

from marketflow.analytics.records import get_closed_candles
from marketflow.functions.numbers import ratio
from marketflow.operators.timeline import OVERLAP_COLUMN, SLICE_COLUMN, Timeline
from marketflow.session import materialize

_STRATEGY_KEYS = ("symbol", "fast_span", "slow_span")
# The widest decimal that Spark multiplies by an integer without rounding.
_SUM_TYPE = "decimal(27,8)"


def backtest_crossover(
    updates: DataFrame,
    fast_spans: Sequence[int] = (3, 5, 10),
    slow_spans: Sequence[int] = (20, 50, 100),
    fee: float = 0.001,
) -> DataFrame:
    """Backtest a moving average crossover for each symbol and pair of fast and slow spans.

    A candle gives a long signal when the fast average exceeds the slow one. The comparison is exact
    and requires both windows to be full; time gaps are ignored. To avoid look-ahead bias, orders
    execute at the next close. Equity starts as 1 in cash and is fully invested after a signal and
    fully in cash otherwise. Each order costs the fraction ``fee`` of equity.

    ``final_equity`` assumes no final liquidation, ``worst_to_peak`` is the minimum ratio of equity to
    its running peak, and ``hold_equity`` is the buy-and-hold equity from the first close, without fees.
    """
    if min(*fast_spans, *slow_spans) < 1 or not 0 <= fee < 1:
        raise ValueError("spans must be positive, and the fee from 0 up to 1")
    grid = sorted(set(product(fast_spans, slow_spans)))
    return _combine_slices(
        _summarize_slices(_compute_strategy_returns(updates, grid, fee))
    )


def _compute_strategy_returns(
    updates: DataFrame, grid: Sequence[tuple[int, int]], fee: float
) -> DataFrame:
    """Compute an order flag (``orders``) and log return (``growth``) per candle and strategy.

    Rows are ordered by symbol first, so only symbols that cross a slice boundary need overlap rows.
    """
    symbol_hash = xxhash64("symbol").alias("symbol_no")
    closes = materialize(
        get_closed_candles(updates).select("symbol", symbol_hash, "start_time", "close")
    )
    timeline = Timeline.of(
        closes, ["symbol"], ["symbol_no", "start_time"], row_weight=len(grid)
    )
    window = timeline.window()
    running_totals = timeline.with_margins(
        closes, before=max(map(max, grid)) + 1, after=0
    ).withColumns(
        {
            "total": F.sum("close").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "known": row_number().over(window),
            "move": log(ratio("close", lag("close").over(window))),
        }
    )

    def rolling_sum(span: int) -> Column:
        return (col("total") - lag("total", span, 0).over(window)).cast(_SUM_TYPE)

    spans = sorted({span for pair in grid for span in pair})
    rolling_sums = map_from_arrays(lit(spans), array(*map(rolling_sum, spans)))
    strategies = inline(
        arrays_zip(*(lit(list(span_values)) for span_values in zip(*grid)))
    )
    candles = running_totals.withColumn("sums", rolling_sums).select(
        "*", strategies.alias("fast_span", "slow_span")
    )

    fast = col("fast_span")
    slow = col("slow_span")
    sum_by_span = col("sums")
    long_signal = (col("known") >= greatest(fast, slow)) & (
        sum_by_span[fast] * slow > sum_by_span[slow] * fast
    )
    with_signals = candles.withColumn("signals", long_signal).drop("sums")
    is_long, was_long = (
        lag("signals", offset, False).over(_slice_window()) for offset in (1, 2)
    )
    positions = with_signals.withColumns({"holds": is_long, "held": was_long}).where(
        ~col(OVERLAP_COLUMN)
    )
    has_order = col("holds") != col("held")
    log_return = when(col("held"), col("move")).otherwise(0.0) + has_order.cast(
        "int"
    ) * math.log1p(-fee)
    return positions.withColumns({"orders": has_order, "growth": log_return})


def _slice_window() -> WindowSpec:
    return Window.partitionBy(*_STRATEGY_KEYS, SLICE_COLUMN).orderBy("start_time")


def _summarize_slices(returns: DataFrame) -> DataFrame:
    """Summarize each slice's log equity curve, relative to the start of the slice."""
    running_window = _slice_window().rowsBetween(Window.unboundedPreceding, 0)
    equity_curve = returns.withColumn("level", F.sum("growth").over(running_window))
    drawdowns = equity_curve.withColumn(
        "fall", col("level") - F.max("level").over(running_window)
    )
    return drawdowns.groupBy(*_STRATEGY_KEYS, SLICE_COLUMN).agg(
        count_if("orders").alias("order_count"),
        F.sum("growth").alias("growth"),
        F.max("level").alias("highest"),
        F.min("level").alias("lowest"),
        F.min("fall").alias("fall"),
        min_by("close", "start_time").alias("first_close"),
        max_by("close", "start_time").alias("last_close"),
    )


def _combine_slices(slices: DataFrame) -> DataFrame:
    """Merge the slice summaries into one result per symbol and strategy.

    The maximum drawdown is either within one slice or from one slice's peak to a later slice's trough.
    """
    preceding = (
        Window.partitionBy(*_STRATEGY_KEYS)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_opening_equity = slices.withColumn(
        "opening", coalesce(F.sum("growth").over(preceding), lit(0.0))
    )
    prior_peak = F.max(col("opening") + col("highest")).over(preceding)
    drawdowns = with_opening_equity.withColumn(
        "fall", least("fall", col("opening") + col("lowest") - prior_peak)
    )
    return drawdowns.groupBy(*_STRATEGY_KEYS).agg(
        F.sum("order_count").alias("order_count"),
        exp(F.sum("growth")).alias("final_equity"),
        exp(F.min("fall")).alias("worst_to_peak"),
        ratio(
            max_by("last_close", SLICE_COLUMN), min_by("first_close", SLICE_COLUMN)
        ).alias("hold_equity"),
    )
