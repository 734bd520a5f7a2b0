"""Plans that replay history or raw frames through streaming jobs and return the stored output."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, lit

from marketflow.analytics.records import filter_valid_quotes, filter_valid_trades
from marketflow.functions.columns import all_not_null
from marketflow.functions.time import MINUTE_MS
from marketflow.operators.rows import top_n_per_group, union_all
from marketflow.session import materialize, create_run_folder
from marketflow.sources.dataset import read_table, stream_table, subscribed_pairs
from marketflow.sources.replay import END_OF_STREAM_MS, Replay
from marketflow.sources.sinks import FolderIndex, ParquetSink
from marketflow.sources.tables import Snapshots
from marketflow.streaming import monitors, views
from marketflow.streaming.alerts import PriceAlertMonitor
from marketflow.streaming.application import DASHBOARDS, Application, start_deliveries
from marketflow.streaming.rollups import OPEN_MINUTES, MaterializedRollup


def _records(
    spark: SparkSession, data_dir: str, table: str, *drop_cols: str
) -> DataFrame:
    """Read a history table, dropping undecodable rows and columns that the replay does not need."""
    return (
        read_table(spark, data_dir, table)
        .where(all_not_null("symbol"))
        .drop(*drop_cols)
    )


def _read_trades(spark: SparkSession, data_dir: str, *drop_cols: str) -> DataFrame:
    return filter_valid_trades(read_table(spark, data_dir, "trades")).drop(*drop_cols)


def _read_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _records(
        spark, data_dir, "candle_updates", "close_time", "taker_buy_quote_volume"
    )


def _run_view(
    build_view: Callable[[DataFrame], DataFrame], records: DataFrame
) -> DataFrame:
    folder = create_run_folder(records.sparkSession, f"live-{build_view.__name__}")
    replay = Replay({"records": records})
    sink = ParquetSink(folder)
    view = build_view(replay.stream("records"))
    replay.run(lambda: views.start_view(view, sink, "view", folder / "checkpoint"))
    return sink.read("view", view.schema)


def _run_monitor(
    spark: SparkSession, monitor_cls: type[monitors.Monitor], **tables: DataFrame
) -> DataFrame:
    folder = create_run_folder(spark, monitor_cls.__name__)
    replay = Replay(tables)
    monitor = monitor_cls(folder)
    replay.run(
        lambda: monitor.start(
            *map(replay.stream, tables), checkpoint=folder / "checkpoint"
        )
    )
    return monitor.read()


def live_ticker_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the 24-hour overview after each batch of ticker snapshots, which may arrive out of order."""
    folder = create_run_folder(spark, "live-ticker_overview")
    view = views.ticker_overview(stream_table(spark, data_dir, "ticker_snapshots"))
    table = Snapshots(folder / "view", view.schema)
    for _ in ("start", "resume"):
        views.start_snapshots(view, table, folder / "checkpoint").awaitTermination()
    return table.read_last()


def live_open_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest candle, open or closed, from a view upserted on every batch."""
    folder = create_run_folder(spark, "live-open_candles")
    replay = Replay({"candles": _read_candles(spark, data_dir)})
    sink = ParquetSink(folder)
    view = views.candle_series(replay.stream("candles"))
    replay.run(lambda: views.start_updates(view, sink, "view", folder / "checkpoint"))
    current_candles = sink.read_current(
        "view", view.schema, views.get_key_columns(view)
    )
    return top_n_per_group(current_candles, ["symbol"], [desc("start_time")], 1).drop(
        "rank_no"
    )


def live_depth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate first-level book size per minute, with a two-minute watermark."""
    return _run_view(
        views.depth_profile,
        _records(spark, data_dir, "depth_updates", "first_update_id"),
    )


def live_candle_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one candle per symbol and minute, finalised two minutes after the minute ends."""
    return _run_view(views.candle_series, _read_candles(spark, data_dir))


def live_trade_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buy and sell flow per minute, with a two-minute watermark."""
    return _run_view(views.trade_flow, _read_trades(spark, data_dir, "record_id"))


def live_open_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot per-minute candles, flow and depth activity midway through the last candle and at end of stream."""
    candles = _read_candles(spark, data_dir)
    depth = _records(spark, data_dir, "depth_updates").select(
        "symbol", "event_time", "arrival_time"
    )
    tables = {
        "candles": candles,
        "trades": _read_trades(spark, data_dir, "record_id"),
        "depth": depth,
    }
    stop_time_ms = coalesce(
        F.max("start_time") + MINUTE_MS // 2, lit(-END_OF_STREAM_MS)
    )
    replay = Replay(tables, at_least=1, stop_at_ms=candles.agg(stop_time_ms).first()[0])
    view = MaterializedRollup(
        OPEN_MINUTES,
        create_run_folder(spark, "live-open_minutes"),
        *map(replay.stream, tables),
    )

    def read_snapshot(snapshot_no: int) -> DataFrame:
        return view.read().select(lit(snapshot_no).alias("reading_no"), "*")

    replay.run_to_stop(lambda: [view.start()])
    first_snapshot = materialize(read_snapshot(1))
    replay.run_to_end(lambda: [view.start()])
    return first_snapshot.union(read_snapshot(2))


def dashboards_to_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the four live dashboards as documents with stable IDs, redeliver some, and read them back."""
    folder = create_run_folder(spark, "dashboard-indices")
    tables = {
        "ticker_snapshots": _records(spark, data_dir, "ticker_snapshots"),
        "depth_updates": _records(spark, data_dir, "depth_updates", "first_update_id"),
        "candle_updates": _read_candles(spark, data_dir),
        "trades": _read_trades(spark, data_dir, "record_id"),
    }
    replay = Replay(tables, at_least=3)
    sink = FolderIndex(folder / "indices")
    streams = {table: replay.stream(table) for table in tables}
    start_queries = partial(start_deliveries, streams, sink, folder / "checkpoints")
    replay.run_to_stop(start_queries)
    replay.run_to_end(start_queries)
    for dashboard in DASHBOARDS:
        sink.deliver(sink.last_delivery(dashboard.name), dashboard.name)
    return union_all(
        dashboard.headlines(sink.documents(dashboard.name), "doc_id")
        for dashboard in DASHBOARDS
    )


def frames_to_live_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish raw frames to file-based topics, write them to history tables, and update the four live dashboards."""
    application = Application(create_run_folder(spark, "application"))
    for _ in ("start", "resume"):
        application.run(
            stream_table(spark, data_dir, "raw_frames"),
            subscribed_pairs(spark, data_dir),
        )
    return union_all(
        dashboard.headlines(view.read())
        for dashboard, view in application.views.items()
    )


def stream_sliding_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's VWAP and price range over a five-minute window that slides every minute."""
    return _run_view(
        views.sliding_vwap, _read_trades(spark, data_dir, "record_id", "buyer_is_maker")
    )


def stream_trade_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of five or more trades, each within one second of the previous trade."""
    return _run_monitor(
        spark,
        monitors.BurstMonitor,
        trades=_read_trades(spark, data_dir, "buyer_is_maker"),
    )


def stream_trade_quote_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed trade to the quotes within one second after it."""
    trades = _read_trades(spark, data_dir, "buyer_is_maker")
    quotes = _records(
        spark, data_dir, "best_quotes", "update_id", "best_bid_qty", "best_ask_qty"
    )
    return _run_monitor(
        spark,
        monitors.QuoteResponseMonitor,
        trades=trades,
        quotes=filter_valid_quotes(quotes),
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a symbol's price has moved 0.5% since its last alert."""
    return _run_monitor(
        spark, PriceAlertMonitor, trades=_read_trades(spark, data_dir, "buyer_is_maker")
    )


def stream_quote_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicates and stale, out-of-order updates from the quote stream."""
    return _run_monitor(
        spark, monitors.QuoteCleaner, quotes=_records(spark, data_dir, "best_quotes")
    )


def stream_quote_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than one minute in each symbol's quotes, including ongoing gaps."""
    quotes = _records(spark, data_dir, "best_quotes").select(
        "record_id", "symbol", "arrival_time"
    )
    return _run_monitor(spark, monitors.SilenceMonitor, quotes=quotes)
