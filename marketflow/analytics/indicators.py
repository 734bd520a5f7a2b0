"""Technical indicators and risk measures over each symbol's closed one-minute candles."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    log1p,
    max_by,
    row_number,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from marketflow.analytics.records import (
    candle_timeline,
    is_close_in_range,
    get_closed_candles,
    compute_minute_returns,
    range_bps,
    with_returns,
)
from marketflow.functions.columns import all_positive, all_not_null
from marketflow.functions.numbers import (
    BASIS_POINTS,
    double,
    quotient,
    ratio,
    to_unscaled,
)
from marketflow.functions.time import MINUTE_MS, time_of_day, utc_date
from marketflow.operators.quantiles import exact_percentiles
from marketflow.operators.smoothing import DecayedSum, with_decayed_sums
from marketflow.operators.timeline import RunningAggregate
from marketflow.session import materialize


def moving_average_bands(
    updates: DataFrame, length: int = 20, num_std: float = 2.0
) -> DataFrame:
    """Compute Bollinger Bands at ``num_std`` standard deviations over the last ``length`` closes."""
    timeline = candle_timeline(updates)
    rolling_window = timeline.window().rowsBetween(1 - length, 0)
    closes = get_closed_candles(updates).select(
        "symbol", "start_time", "close", double("close").alias("level")
    )
    is_window_full = row_number().over(timeline.window()) >= length
    rolling_stats = timeline.moving(
        closes,
        before=length - 1,
        moving_average=when(is_window_full, avg("level").over(rolling_window)),
        half_width=num_std * stddev_pop("level").over(rolling_window),
    )
    return rolling_stats.select(
        "symbol",
        "start_time",
        "close",
        "moving_average",
        (col("moving_average") + col("half_width")).alias("upper_band"),
        (col("moving_average") - col("half_width")).alias("lower_band"),
    )


def macd(
    updates: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, the MACD line and the signal line.

    An EMA of an EMA equals a weighted difference of the two single EMAs, so the signal line is
    computed in the same pass over the closes. The signal span must differ from the other two.
    """
    if signal in (fast, slow):
        raise ValueError("the signal span must differ from the fast and slow spans")
    alphas = {"fast": 2 / (fast + 1), "slow": 2 / (slow + 1), "plain": 2 / (signal + 1)}

    def build_ema(alpha: float) -> DecayedSum:
        """Build the EMA of the price change since the first close, which starts at exactly 0."""
        return DecayedSum(alpha * double(col("close") - col("first_close")), 1 - alpha)

    def apply_signal_ema(name: str) -> Column:
        inner_alpha = alphas[name]
        outer_alpha = alphas["plain"]
        weighted_diff = outer_alpha * (1 - inner_alpha) * col(name) - inner_alpha * (
            1 - outer_alpha
        ) * col("plain")
        return weighted_diff / (outer_alpha - inner_alpha)

    indexed_closes = candle_timeline(updates).running(
        get_closed_candles(updates).select("symbol", "start_time", "close"),
        position=RunningAggregate.count(),
        first_close=RunningAggregate.first("close"),
    )
    emas = with_decayed_sums(
        indexed_closes,
        ["symbol"],
        "position",
        **{name: build_ema(alpha) for name, alpha in alphas.items()},
    )
    return emas.select(
        "symbol",
        "start_time",
        (double("first_close") + col("fast")).alias("ema_fast"),
        (double("first_close") + col("slow")).alias("ema_slow"),
        (col("fast") - col("slow")).alias("macd"),
        (apply_signal_ema("fast") - apply_signal_ema("slow")).alias("signal"),
    )


def compute_rsi_atr(updates: DataFrame, length: int = 14) -> DataFrame:
    """Compute Wilder's RSI and average true range after a warm-up of ``length`` price changes."""
    candles = get_closed_candles(updates, all_positive("high", "low", "close"))
    with_prev_close = candle_timeline(updates).running(
        candles.select("symbol", "start_time", "high", "low", "close"),
        move_no=RunningAggregate.count().before(),
        previous=RunningAggregate.last("close").before(),
    )
    high, low, close, prev_close = map(col, ("high", "low", "close", "previous"))
    decay = 1 - 1 / length

    def wilder_smooth(value: Column) -> DecayedSum:
        # Scale up the initial values to offset their decay, seeding the average with a simple mean.
        seed_weight = F.pow(lit(decay), least(col("move_no") - length, lit(0)))
        return DecayedSum(double(value) * seed_weight / length, decay)

    smoothed = with_decayed_sums(
        with_prev_close.where(all_not_null("previous")),
        ["symbol"],
        "move_no",
        gain=wilder_smooth(greatest(close - prev_close, lit(0))),
        loss=wilder_smooth(greatest(prev_close - close, lit(0))),
        atr=wilder_smooth(
            greatest(high - low, F.abs(high - prev_close), F.abs(low - prev_close))
        ),
    )
    rsi = 100 * ratio("gain", col("gain") + col("loss"))
    return smoothed.where(col("move_no") >= length).select(
        "symbol", "start_time", rsi.alias("rsi"), "atr"
    )


def compute_realized_volatility(updates: DataFrame) -> DataFrame:
    """Compute daily realized volatility from one-minute returns, and Parkinson's high-low estimate."""
    log_range = log1p(ratio(col("high") - col("low"), "low"))
    return (
        with_returns(get_closed_candles(updates, is_close_in_range()), keep_all=True)
        .groupBy("symbol", utc_date("start_time").alias("trade_date"))
        .agg(
            count("*").alias("candle_count"),
            count("log_return").alias("return_count"),
            sqrt(F.sum(col("log_return") ** 2)).alias("realized_vol"),
            sqrt(F.sum(log_range**2) / (4 * math.log(2))).alias("range_vol"),
        )
    )


def compute_tail_risk(updates: DataFrame, tail_percent: int = 5) -> DataFrame:
    """Compute one-minute historical value at risk and expected shortfall per symbol, in basis points.

    VaR is the smallest loss in the worst ``tail_percent`` percent of minutes; expected shortfall
    is the mean loss over those minutes.
    """
    returns = materialize(compute_minute_returns(updates))
    thresholds = materialize(
        exact_percentiles(returns, ["symbol"], "log_return", {"limit": tail_percent})
    )
    tail_return = when(col("log_return") <= col("limit"), col("log_return"))
    return (
        returns.join(thresholds, "symbol")
        .groupBy("symbol")
        .agg(
            count("*").alias("return_count"),
            (-BASIS_POINTS * F.max(tail_return)).alias("value_at_risk_bps"),
            (-BASIS_POINTS * avg(tail_return)).alias("shortfall_bps"),
            (-BASIS_POINTS * F.min(tail_return)).alias("worst_loss_bps"),
        )
    )


def max_drawdown(updates: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown and the time it recovered to the prior peak close."""
    timeline = candle_timeline(updates)
    closes = materialize(
        get_closed_candles(updates).select("symbol", "start_time", "close")
    )
    # Negate the timestamp so ties resolve to the earliest candle.
    tiebreak = (-col("start_time")).alias("earliest")
    running_peaks = timeline.running(
        closes, peak=RunningAggregate.max(struct("close", tiebreak))
    )
    # Divide unscaled integers to avoid rounding the inputs, so equal drawdowns compare as equal.
    drawdown = ratio(
        to_unscaled(col("peak.close") - col("close")), to_unscaled("peak.close")
    )
    drawdown_struct = struct(
        drawdown.alias("drawdown"),
        (-col("peak.earliest")).alias("peak_time"),
        col("peak.close").alias("peak_close"),
        col("start_time").alias("trough_time"),
        col("close").alias("trough_close"),
    )
    max_drawdowns = materialize(
        running_peaks.groupBy("symbol")
        .agg(max_by(drawdown_struct, struct(drawdown, tiebreak)).alias("fall"))
        .select("symbol", "fall.*")
    )
    has_recovered = (col("start_time") > col("trough_time")) & (
        col("close") >= col("peak_close")
    )
    return (
        closes.join(max_drawdowns, "symbol")
        .groupBy(*max_drawdowns.columns)
        .agg(F.min(when(has_recovered, col("start_time"))).alias("recovery_time"))
    )


def compute_intraday_profile(updates: DataFrame, slot_minutes: int = 15) -> DataFrame:
    """Compute mean volume, trade count and price range per symbol and UTC time-of-day slot."""
    is_valid = all_not_null("num_trades") & (col("volume") >= 0) & is_close_in_range()
    slot_start = (
        quotient(time_of_day("start_time"), slot_minutes * MINUTE_MS) * slot_minutes
    )
    slot_stats = (
        get_closed_candles(updates, is_valid)
        .groupBy("symbol", slot_start.cast("int").alias("slot_minute"))
        .agg(
            count_distinct(utc_date("start_time")).alias("day_count"),
            count("*").alias("candle_count"),
            avg(double("volume")).alias("mean_volume"),
            avg("num_trades").alias("mean_trades"),
            avg(range_bps()).alias("mean_range_bps"),
        )
    )
    # Window partitions stay small: each symbol has at most one row per time slot.
    symbol_window = Window.partitionBy("symbol")
    total_volume = F.sum(col("mean_volume") * col("candle_count")).over(symbol_window)
    overall_mean_volume = total_volume / F.sum("candle_count").over(symbol_window)
    return slot_stats.withColumn(
        "relative_volume", ratio("mean_volume", overall_mean_volume)
    )
