"""Distributions of trade values, sizes and price levels, computed with mergeable aggregates."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    when,
)

from marketflow.analytics.records import filter_valid_trades
from marketflow.functions.numbers import double, to_unscaled
from marketflow.functions.time import utc_date

# These sizes give a rank error of about 0.15% (KLL) and a distinct count error of about 0.8% (HLL).
_QUANTILE_SKETCH_SIZE = 2048
_DISTINCT_SKETCH_BITS = 14


def _build_daily_sketches(trades: DataFrame, sketch_agg: Column) -> DataFrame:
    grouped = filter_valid_trades(trades).groupBy(
        "symbol", utc_date("trade_time").alias("day")
    )
    return grouped.agg(count("*").alias("trades"), sketch_agg.alias("sketch"))


def estimate_trade_value_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 trade value per symbol, by day and over ``all`` days.

    Trades are scanned once to build daily KLL sketches, which are merged for the full history.
    """
    notional = double("price") * double("quantity")
    sketches = _build_daily_sketches(
        trades, kll_sketch_agg_double(notional, _QUANTILE_SKETCH_SIZE)
    )
    period_sketches = (
        sketches.withColumn(
            "period", explode(array(col("day").cast("string"), lit("all")))
        )
        .groupBy("symbol", "period")
        .agg(
            F.sum("trades").alias("trade_count"),
            kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantile_cols = {
        f"p{percentile}": kll_sketch_get_quantile_double(
            "sketch", lit(percentile / 100)
        )
        for percentile in (50, 90, 99)
    }
    return period_sketches.withColumns(quantile_cols).drop("sketch")


def estimate_distinct_prices(trades: DataFrame) -> DataFrame:
    """Estimate each symbol's distinct trade price count per day and over a trailing 7-day window.

    Trades are scanned once to build daily HLL sketches, which are unioned for the weekly counts.
    """
    sketches = _build_daily_sketches(
        trades, hll_sketch_agg(to_unscaled("price"), _DISTINCT_SKETCH_BITS)
    )
    is_same_day = col("days_later") == 0
    return (
        sketches.withColumn("days_later", explode(lit(list(range(7)))))
        .groupBy("symbol", date_add("day", "days_later").alias("trade_date"))
        .agg(
            F.max(when(is_same_day, col("trades"))).alias("trade_count"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias("day_levels"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("week_levels"),
        )
        .where(col("trade_count").isNotNull())
    )


def find_frequent_sizes(
    trades: DataFrame, min_share: Decimal = Decimal("0.02")
) -> DataFrame:
    """Find the quantities that account for at least ``min_share`` of a symbol's trades.

    Counts are exact, since frequent sizes benefit most from partial aggregation before the shuffle.
    """
    valid_trades = filter_valid_trades(trades)
    size_counts = valid_trades.groupBy("symbol", "quantity").agg(
        count("*").alias("estimated_count")
    )
    symbol_totals = size_counts.groupBy("symbol").agg(
        F.sum("estimated_count").alias("trade_count")
    )
    return (
        size_counts.join(symbol_totals, "symbol")
        .where(col("estimated_count") >= col("trade_count") * min_share)
        .select("symbol", "quantity", "trade_count", "estimated_count")
    )
