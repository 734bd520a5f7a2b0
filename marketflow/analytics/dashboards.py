"""Queries for the four dashboards: overview, depth, candlesticks and trade flow.

Each view is a single aggregation with partial aggregation before the shuffle. The ``summarize_*``
functions take ``GroupedData``, so the live views compute the same columns over streaming windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct, when

from marketflow.analytics.records import (
    CANDLE_VALUES,
    is_buy,
    is_sell,
    filter_valid_trades,
)
from marketflow.feeds import VOLUME
from marketflow.functions.columns import all_not_null
from marketflow.functions.numbers import double, ratio, sum_or_zero
from marketflow.functions.time import MINUTE_MS, floor_time
from marketflow.ingest.enrich import candle_range, candle_return, spread, trade_value

TICKER_COLUMNS = (
    "event_time",
    "open",
    "close",
    "high",
    "low",
    "price_change_percent",
    "volume",
    "quote_volume",
    "best_bid_price",
    "best_ask_price",
    "num_trades",
)
DEPTH_COLUMNS = (
    "last_update_id",
    "best_bid_price",
    "best_bid_qty",
    "best_ask_price",
    "best_ask_qty",
)
CANDLE_COLUMNS = ("event_time", *CANDLE_VALUES, "is_closed")
TICKER_ORDER = ("event_time", "num_trades", "record_id")
DEPTH_ORDER = ("last_update_id", "record_id")
CANDLE_ORDER = ("is_closed", "event_time", "num_trades", "record_id")
FLOW_COLUMNS = (
    "trade_count",
    "quantity",
    "buy_qty",
    "sell_qty",
    "net_qty",
    "traded_value",
    "vwap",
)


def get_top_row_per_group(
    grouped: GroupedData,
    order_by: Sequence[str],
    columns: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return ``columns`` from each group's highest row by ``order_by``, along with ``extra_aggs``.

    Nulls sort lowest, and all values in ``columns`` come from the same row.
    """
    row = struct(*dict.fromkeys([*order_by, *columns]))
    top_rows = grouped.agg(*extra_aggs, F.max(row).alias("_best"))
    return top_rows.select("*", *(f"_best.{name}" for name in columns)).drop("_best")


def summarize_tickers(grouped: GroupedData, *extra_aggs: Column) -> DataFrame:
    """Return each group's latest snapshot and its spread. Snapshots overlap in time, so are not summed."""
    return get_top_row_per_group(
        grouped, TICKER_ORDER, TICKER_COLUMNS, *extra_aggs
    ).withColumn("spread", spread())


def summarize_depth(grouped: GroupedData) -> DataFrame:
    """Return each group's update count, mean first-level sizes and latest update's levels."""
    return get_top_row_per_group(
        grouped,
        DEPTH_ORDER,
        DEPTH_COLUMNS,
        count("*").alias("update_count"),
        avg(double("best_bid_qty")).alias("mean_bid_qty"),
        avg(double("best_ask_qty")).alias("mean_ask_qty"),
    )


def summarize_candles(grouped: GroupedData) -> DataFrame:
    """Return each group's closed candle, falling back to its latest update."""
    return get_top_row_per_group(grouped, CANDLE_ORDER, CANDLE_COLUMNS)


def quantity_by_side() -> list[Column]:
    """Return the ``quantity``, ``buy_qty`` and ``sell_qty`` aggregates.

    Trades with an unknown side count only towards ``quantity``.
    """
    return [
        F.sum("quantity").alias("quantity"),
        sum_or_zero(when(is_buy(), col("quantity"))).alias("buy_qty"),
        sum_or_zero(when(is_sell(), col("quantity"))).alias("sell_qty"),
    ]


def flow_aggregates() -> list[Column]:
    """Return the additive trade flow aggregates."""
    return [
        count("*").alias("trade_count"),
        *quantity_by_side(),
        F.sum(trade_value()).alias("traded_value"),
    ]


def derive_flow_metrics(totals: DataFrame) -> DataFrame:
    """Derive net quantity and VWAP from the ``flow_aggregates`` columns."""
    flow = totals.withColumns(
        {
            "net_qty": (col("buy_qty") - col("sell_qty")).cast(VOLUME),
            "vwap": ratio("traded_value", "quantity"),
        }
    )
    return flow.select(
        *(name for name in flow.columns if name not in FLOW_COLUMNS), *FLOW_COLUMNS
    )


def summarize_flow(grouped: GroupedData) -> DataFrame:
    """Compute buy, sell and net quantity, traded value and VWAP per group."""
    return derive_flow_metrics(grouped.agg(*flow_aggregates()))


def ticker_overview(snapshots: DataFrame, as_of_ms: int | None = None) -> DataFrame:
    """Return each symbol's latest 24-hour statistics, optionally as of ``as_of_ms``."""
    valid_snapshots = snapshots.where(all_not_null("symbol", "event_time"))
    if as_of_ms is not None:
        valid_snapshots = valid_snapshots.where(col("event_time") <= as_of_ms)
    return summarize_tickers(valid_snapshots.groupBy("symbol"))


def depth_profile(updates: DataFrame, interval_ms: int = 5 * MINUTE_MS) -> DataFrame:
    """Summarize first-level bid and ask sizes per symbol and time bucket."""
    bucket = floor_time("event_time", interval_ms).alias("bucket_start")
    return summarize_depth(
        updates.where(all_not_null("symbol", "event_time")).groupBy("symbol", bucket)
    )


def candle_series(updates: DataFrame) -> DataFrame:
    """Build one candle per symbol and minute, with its return and range."""
    valid_updates = updates.where(all_not_null("symbol", "start_time"))
    candles = summarize_candles(valid_updates.groupBy("symbol", "start_time"))
    return candles.withColumns(
        {"price_change_percent": candle_return(), "volatility": candle_range()}
    )


def trade_flow(trades: DataFrame, interval_ms: int = MINUTE_MS) -> DataFrame:
    """Aggregate taker buy and sell flow per symbol and time bucket."""
    bucket = floor_time("trade_time", interval_ms).alias("bucket_start")
    return summarize_flow(filter_valid_trades(trades).groupBy("symbol", bucket))
