"""Streaming views over history records in arrival order.

A windowed view can be written in append mode, which emits each row once the watermark finalizes it, or
upserted on every micro-batch, which also exposes open windows. State is kept only for open windows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_millis
from pyspark.sql.streaming import StreamingQuery

from marketflow.analytics import dashboards
from marketflow.analytics.records import is_valid_trade
from marketflow.feeds import VOLUME
from marketflow.functions.columns import all_not_null
from marketflow.functions.numbers import double, ratio
from marketflow.functions.time import MINUTE_MS
from marketflow.sources.folders import Folder
from marketflow.sources.sinks import KeyedSink, Sink
from marketflow.sources.tables import Snapshots
from marketflow.streaming.control import batch_name, start_stream
from marketflow.streaming.lateness import Lateness


def get_key_columns(view: DataFrame) -> list[str]:
    """Return the columns that uniquely identify a row in a view from this module."""
    return [
        name
        for name in ("symbol", "bucket_start", "start_time", "window_start")
        if name in view.columns
    ]


def start_view(
    view: DataFrame,
    sink: Sink,
    table: str,
    checkpoint: Folder,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that appends a view's finalized rows to ``table``."""
    return start_stream(
        sink.writer(view, table, get_key_columns(view)), checkpoint, every
    )


def start_updates(
    view: DataFrame,
    sink: KeyedSink,
    table: str,
    checkpoint: Folder,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts each micro-batch's updated rows into ``table``.

    Does not support ``sliding_vwap``, which chains two aggregations.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.upsert(batch_df, table, get_key_columns(view), batch_id)

    return start_stream(
        view.writeStream.outputMode("update").foreachBatch(upsert_batch),
        checkpoint,
        every,
    )


def start_snapshots(
    view: DataFrame, table: Snapshots, checkpoint: Folder, every: str | None = None
) -> StreamingQuery:
    """Write a full snapshot of a view after each micro-batch; ``table.read_last()`` returns the latest."""

    def write_snapshot(snapshot: DataFrame, batch_id: int) -> None:
        if batch_name(batch_id) in table:
            # A replayed batch must still be computed, or its state would not be committed.
            snapshot.write.format("noop").mode("append").save()
        else:
            table.append(snapshot, batch_name(batch_id))

    writer = view.writeStream.outputMode("complete").foreachBatch(write_snapshot)
    return start_stream(writer, checkpoint, every)


def _event_time_window(width_ms: int, slide_ms: int | None = None) -> Column:
    return F.window(
        "event", f"{width_ms} milliseconds", f"{slide_ms or width_ms} milliseconds"
    )


def _replace_window_with_start(view: DataFrame, start_column: str) -> DataFrame:
    """Replace the window column with its start time in epoch milliseconds."""
    value_columns = view.drop("symbol", "window").columns
    return view.select(
        "symbol", unix_millis("window.start").alias(start_column), *value_columns
    )


def ticker_overview(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot and the snapshot count per symbol, including late arrivals."""
    grouped = snapshots.where(all_not_null("symbol", "event_time")).groupBy("symbol")
    overview = dashboards.summarize_tickers(grouped, count("*").alias("snapshot_count"))
    return overview.select(
        "symbol", *dashboards.TICKER_COLUMNS, "spread", "snapshot_count"
    )


def depth_profile(
    updates: DataFrame, width_ms: int = MINUTE_MS, lateness: Lateness = Lateness()
) -> DataFrame:
    """Aggregate top-of-book bid and ask size per symbol and time bucket."""
    on_time_df = lateness.admit(updates, all_not_null("symbol"), "event_time")
    profile = dashboards.summarize_depth(
        on_time_df.groupBy("symbol", _event_time_window(width_ms))
    )
    return _replace_window_with_start(profile, "bucket_start")


def candle_series(updates: DataFrame, lateness: Lateness = Lateness()) -> DataFrame:
    """Return one candle per symbol and minute, measuring lateness from the end of the minute."""
    with_end_time = updates.withColumn("end_time", col("start_time") + MINUTE_MS)
    on_time_df = lateness.admit(with_end_time, all_not_null("symbol"), "end_time")
    return dashboards.summarize_candles(
        on_time_df.groupBy("symbol", "start_time", "event")
    ).drop("event")


def trade_flow(
    trades: DataFrame, width_ms: int = MINUTE_MS, lateness: Lateness = Lateness()
) -> DataFrame:
    """Aggregate taker buys and sells per symbol and time bucket."""
    on_time_df = lateness.admit(trades, is_valid_trade(), "trade_time")
    flow = dashboards.summarize_flow(
        on_time_df.groupBy("symbol", _event_time_window(width_ms))
    )
    return _replace_window_with_start(flow, "bucket_start")


def sliding_vwap(
    trades: DataFrame,
    width_ms: int = 5 * MINUTE_MS,
    slide_ms: int = MINUTE_MS,
    lateness: Lateness = Lateness(),
) -> DataFrame:
    """Compute the volume-weighted average price and price range over sliding windows.

    Trades are pre-aggregated into non-overlapping panes, so only the panes are replicated per window.
    """

    def aggregate_by_window(df: DataFrame, window: Column) -> DataFrame:
        return df.groupBy("symbol", window).agg(
            F.sum("trade_count").alias("trade_count"),
            F.sum("quantity").cast(VOLUME).alias("quantity"),
            F.sum("value").alias("value"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )

    price = col("price")
    trade_metrics = lateness.admit(trades, is_valid_trade(), "trade_time").withColumns(
        {
            "trade_count": lit(1),
            "value": double(price) * double("quantity"),
            "low": price,
            "high": price,
        }
    )
    panes = aggregate_by_window(
        trade_metrics, _event_time_window(math.gcd(width_ms, slide_ms))
    )
    windows = aggregate_by_window(
        panes.withColumnRenamed("window", "event"),
        _event_time_window(width_ms, slide_ms),
    )
    vwap = ratio("value", "quantity").alias("vwap")
    return _replace_window_with_start(windows, "window_start").select(
        "symbol", "window_start", "trade_count", "quantity", vwap, "low", "high"
    )
