"""Resample trades and candles into bars and chart series by time, volume or chart width."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
)

from marketflow.analytics.records import (
    CANDLE_VALUES,
    TRADE_ORDER,
    candle_timeline,
    get_closed_candles,
    is_buy,
    filter_valid_trades,
)
from marketflow.functions.columns import all_positive
from marketflow.functions.numbers import (
    quotient,
    ratio,
    sum_or_zero,
    to_unscaled,
    wide_divmod,
)
from marketflow.functions.time import (
    DAY_MS,
    MINUTE_MS,
    SECOND_MS,
    floor_time,
    time_of_day,
)
from marketflow.ingest.enrich import trade_value
from marketflow.operators.quantiles import exact_percentiles
from marketflow.operators.timeline import RunningAggregate, Timeline
from marketflow.session import materialize

_OHLC_COLUMNS = ("open", "high", "low", "close")


def _ohlcv_aggregates() -> list[Column]:
    sort_key = struct(*TRADE_ORDER)
    return [
        min_by("price", sort_key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        max_by("price", sort_key).alias("close"),
        F.sum("quantity").alias("volume"),
        count("*").alias("num_trades"),
    ]


def build_time_bars(trades: DataFrame, interval_ms: int = 10 * SECOND_MS) -> DataFrame:
    """Aggregate trades into OHLCV bars per symbol and time bucket."""
    taker_buy_quote_volume = sum_or_zero(when(is_buy(), trade_value())).alias(
        "taker_buy_quote_volume"
    )
    return (
        filter_valid_trades(trades)
        .groupBy("symbol", floor_time("trade_time", interval_ms).alias("bar_start"))
        .agg(*_ohlcv_aggregates(), taker_buy_quote_volume)
    )


def build_volume_bars(trades: DataFrame, medians_per_bar: int = 100) -> DataFrame:
    """Build volume bars of about ``medians_per_bar`` times the symbol's median trade quantity.

    Each trade is assigned to the bar in which it starts, so large trades leave gaps in ``bar_no``.
    """
    valid_trades = filter_valid_trades(trades).select(
        "symbol", *TRADE_ORDER, "price", "quantity"
    )
    bar_sizes = exact_percentiles(
        valid_trades, ["symbol"], "quantity", {"median": 50}
    ).select(
        "symbol",
        (to_unscaled("median").cast("decimal(18,0)") * medians_per_bar).alias("size"),
    )
    with_prior_volume = Timeline.of(valid_trades, ["symbol"], TRADE_ORDER).running(
        valid_trades,
        earlier=RunningAggregate.sum(
            to_unscaled("quantity").cast("decimal(18,0)")
        ).before(),
    )
    bar_no, _ = wide_divmod(coalesce("earlier", lit(0)), col("size"))
    return (
        with_prior_volume.join(materialize(bar_sizes), "symbol")
        .groupBy("symbol", bar_no.alias("bar_no"))
        .agg(
            F.min("trade_time").alias("first_trade_time"),
            F.max("trade_time").alias("last_trade_time"),
            *_ohlcv_aggregates(),
        )
    )


def downsample_prices(trades: DataFrame, pixels: int = 1000) -> DataFrame:
    """Keep the first, last, lowest and highest trade per pixel column, preserving the rendered line.

    Implements M4 aggregation (Jugel et al., 2014) with a time axis shared by all symbols.
    """
    valid_trades = filter_valid_trades(trades)
    min_time, max_time = (
        valid_trades.agg(F.min("trade_time"), F.max("trade_time")).fillna(0).first()
    )
    pixel = quotient(
        (col("trade_time") - min_time) * pixels, max_time - min_time + 1
    ).cast("int")
    trade = struct(*TRADE_ORDER, "price")
    m4_aggregates = {
        "first": F.min(trade),
        "last": F.max(trade),
        "low": min_by(trade, struct("price", *TRADE_ORDER)),
        "high": min_by(trade, struct(-col("price"), *TRADE_ORDER)),
    }
    return (
        valid_trades.groupBy("symbol", pixel.alias("pixel"))
        .agg(*(expr.alias(name) for name, expr in m4_aggregates.items()))
        .withColumn("trade", explode(array_distinct(array(*m4_aggregates))))
        .select(
            "trade.record_id",
            "symbol",
            "pixel",
            "trade.trade_time",
            "trade.price",
            *(
                (col("trade") == col(name)).alias(f"is_{name}")
                for name in m4_aggregates
            ),
        )
    )


def _candle_rollup_aggregates() -> list[Column]:
    return [
        min_by("open", "start_time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "start_time").alias("close"),
        sum_or_zero("volume").alias("volume"),
        sum_or_zero("num_trades").alias("num_trades"),
        F.sum("candle_count").alias("candle_count"),
    ]


def roll_up_candles(
    updates: DataFrame, intervals: Sequence[int] = (5, 15, 60, 1440)
) -> DataFrame:
    """Roll up closed one-minute candles to each of ``intervals``, given in minutes."""
    # Pre-aggregate to the GCD of the intervals to reduce the number of rows to explode.
    base_bucket = floor_time("start_time", math.gcd(*intervals) * MINUTE_MS).alias(
        "step_start"
    )
    base_candles = (
        get_closed_candles(updates, all_positive(*_OHLC_COLUMNS))
        .withColumn("candle_count", lit(1))
        .groupBy("symbol", base_bucket)
        .agg(*_candle_rollup_aggregates())
        .withColumnRenamed("step_start", "start_time")
    )
    minutes = col("interval_minutes")
    bucket = floor_time("start_time", minutes.cast("bigint") * MINUTE_MS).alias(
        "bucket_start"
    )
    return (
        base_candles.withColumn("interval_minutes", explode(lit(list(intervals))))
        .groupBy("symbol", minutes, bucket)
        .agg(*_candle_rollup_aggregates())
        .withColumn("complete", col("candle_count") == minutes)
    )


def fill_candle_gaps(updates: DataFrame, max_missing: int = 5) -> DataFrame:
    """Return closed candles, forward-filling gaps of up to ``max_missing`` minutes at the previous close."""
    is_minute_aligned = pmod("start_time", lit(MINUTE_MS)) == 0
    candles = get_closed_candles(
        updates, all_positive("close") & is_minute_aligned
    ).drop("num_trades")
    timeline = candle_timeline(updates)
    next_start = lead("start_time").over(timeline.window())
    missing_count = quotient(next_start - col("start_time"), MINUTE_MS) - 1
    with_gaps = timeline.moving(candles, after=1, missing=missing_count)
    fill_count = when(col("missing") <= max_missing, col("missing")).otherwise(0)
    is_filled = col("step") > 0
    return with_gaps.withColumn("step", explode(sequence(lit(0), fill_count))).select(
        "symbol",
        (col("start_time") + col("step") * MINUTE_MS).alias("start_time"),
        *(
            when(is_filled, col("close")).otherwise(col(name)).alias(name)
            for name in _OHLC_COLUMNS
        ),
        when(is_filled, 0).otherwise(col("volume")).alias("volume"),
        is_filled.alias("filled"),
    )


def compute_rolling_24h_stats(updates: DataFrame) -> DataFrame:
    """Compute trailing 24-hour ticker statistics for each closed candle.

    The window is split into the current day to date and the remainder of the previous day. Both are
    running aggregates within one day, so each candle takes O(1) work instead of a 1,440-row scan.
    """
    replicated = (
        get_closed_candles(updates, all_positive(*_OHLC_COLUMNS))
        .fillna(0, ["volume", "num_trades"])
        .withColumn("days_ago", explode(lit([0, 1])))
        .withColumn("day", floor_time("start_time", DAY_MS) + col("days_ago") * DAY_MS)
        .withColumn("clock", time_of_day("start_time"))
    )
    day_window = Window.partitionBy("symbol", "day")
    running_window = day_window.orderBy("clock")
    remainder_window = day_window.orderBy(desc("clock")).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def partial_aggregates(agg_func, value: Column) -> tuple[Column, Column]:
        previous_day = agg_func(when(col("days_ago") == 1, value)).over(
            remainder_window
        )
        return previous_day, agg_func(when(col("days_ago") == 0, value)).over(
            running_window
        )

    def rolling_sum(value: Column, sql_type: str) -> Column:
        previous_day, current_day = (
            part.cast(sql_type) for part in partial_aggregates(F.sum, value)
        )
        return coalesce(previous_day + current_day, current_day)

    stats = replicated.withColumns(
        {
            "open": coalesce(*partial_aggregates(F.min, struct("start_time", "open")))[
                "open"
            ],
            "high": greatest(*partial_aggregates(F.max, col("high"))),
            "low": least(*partial_aggregates(F.min, col("low"))),
            "volume": rolling_sum(col("volume"), "decimal(37,8)"),
            "num_trades": rolling_sum(col("num_trades"), "bigint"),
            "candle_count": rolling_sum(lit(1), "bigint"),
        }
    )
    change_percent = 100 * ratio(col("close") - col("open"), "open")
    return stats.where(col("days_ago") == 0).select(
        "symbol",
        "start_time",
        *CANDLE_VALUES,
        "candle_count",
        change_percent.alias("price_change_percent"),
    )
