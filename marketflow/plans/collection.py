"""Plans that ingest the raw frame archive."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, json_tuple, lit

from marketflow.analytics.book import build_latest_ladder, explode_book_levels
from marketflow.analytics.dashboards import trade_flow
from marketflow.feeds import CANDLE, DEPTH, FEEDS, QUOTE, TICKER, TRADE, Feed, Numbers
from marketflow.functions.time import HOUR_MS
from marketflow.ingest.backfill import (
    PairTradeTable,
    DeduplicatedTradeTable,
    backfill_feeds,
)
from marketflow.ingest.book_updates import BookRecorder, book_diffs
from marketflow.ingest.capture import count_frames_by_run, run_daily_capture
from marketflow.ingest.messages import REJECTS_TOPIC, decode, payload_text
from marketflow.ingest.quarantine import FrameQuarantine
from marketflow.operators.rows import union_all
from marketflow.session import materialize, create_run_folder
from marketflow.sources.brokers import FolderBroker
from marketflow.sources.dataset import read_table, stream_table, subscribed_pairs
from marketflow.sources.folders import Folder
from marketflow.sources.replay import split_by_time
from marketflow.sources.sinks import ParquetSink
from marketflow.streaming.collector import start_collector
from marketflow.streaming.indexer import Indexer

# Capture runs in execution order: (feeds, start in seconds after midnight UTC, duration in seconds).
_CAPTURE_RUNS = (
    ([TRADE], 0, 300),
    ([TICKER, CANDLE], 0, 600),
    (FEEDS, 0, 600),
    ([DEPTH], 86_100, 600),
    (FEEDS, 0, 600),
)


def _publish_feeds(
    folder: Folder, data_dir: str, feeds: Sequence[Feed], numeric_types: Numbers
) -> FolderBroker:
    broker = FolderBroker(folder / "topics")
    start_collector(
        stream_table(folder.spark, data_dir, "raw_frames"),
        subscribed_pairs(folder.spark, data_dir),
        broker,
        folder / "checkpoints" / "collector",
        feeds=feeds,
        numbers=numeric_types,
    ).awaitTermination()
    return broker


def _collect_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    broker = _publish_feeds(
        create_run_folder(spark, f"collect-{feed.channel}"),
        data_dir,
        [feed],
        Numbers.DOUBLE,
    )
    return decode(broker.read(feed.topic), feed, Numbers.DOUBLE)


def collect_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the subscribed pairs' trade frames as flat messages, and read the topic back."""
    return _collect_feed(spark, data_dir, TRADE)


def collect_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the subscribed pairs' 24-hour tickers as flat messages, and read the topic back."""
    return _collect_feed(spark, data_dir, TICKER)


def collect_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the first bid and ask level of each book update, and read the topic back."""
    return _collect_feed(spark, data_dir, DEPTH)


def collect_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the subscribed pairs' best quotes as flat messages, and read the topic back."""
    return _collect_feed(spark, data_dir, QUOTE)


def collect_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the subscribed pairs' candle updates as flat messages, and read the topic back."""
    return _collect_feed(spark, data_dir, CANDLE)


def collect_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect all five feeds in one pass, and count published and rejected frames per channel."""
    broker = _publish_feeds(
        create_run_folder(spark, "collect"), data_dir, FEEDS, Numbers.DOUBLE
    )
    published = (
        broker.read(feed.topic).select(lit(feed.channel).alias("channel"))
        for feed in FEEDS
    )
    reject_fields = json_tuple(payload_text(), "channel", "reason").alias(
        "channel", "reason"
    )
    messages = union_all([*published, broker.read(REJECTS_TOPIC).select(reject_fields)])
    outcome = coalesce("reason", lit("published")).alias("outcome")
    return messages.groupBy("channel", outcome).agg(count("*").alias("frame_count"))


def frames_to_trade_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish raw trade frames, index them into a table and compute hourly flow, using exact decimals."""
    folder = create_run_folder(spark, "frames-to-trade-flow")
    broker = _publish_feeds(folder, data_dir, [TRADE], Numbers.DECIMAL)
    sink = ParquetSink(folder / "tables")
    indexer = Indexer(broker, sink, folder / "checkpoints", Numbers.DECIMAL)
    indexer.run([TRADE])
    return trade_flow(sink.read(TRADE.table, indexer.rows(TRADE).schema), HOUR_MS)


def daily_capture_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all feeds for each day's first ten minutes, and report sent and skipped frames."""
    folder = create_run_folder(spark, "daily-capture")
    return run_daily_capture(
        read_table(spark, data_dir, "raw_frames"),
        subscribed_pairs(spark, data_dir),
        FolderBroker(folder / "topics"),
        folder / "report",
    )


def capture_feed_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run partial, overlapping and repeated captures against shared topics, and count frames per run."""
    folder = create_run_folder(spark, "feed-schedules")
    frames = read_table(spark, data_dir, "raw_frames")
    pairs = subscribed_pairs(spark, data_dir)
    broker = FolderBroker(folder / "topics")
    runs_folder = folder / "runs"
    for run_no, (feeds, start_second, seconds) in enumerate(_CAPTURE_RUNS, start=1):
        run_daily_capture(
            frames,
            pairs,
            broker,
            runs_folder,
            feeds=feeds,
            start_second=start_second,
            seconds=seconds,
            run_no=run_no,
        )
    return count_frames_by_run(runs_folder)


def add_pairs_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the subscribed pairs' trades, backfill all other listed pairs, and summarise both loads."""
    frames = read_table(spark, data_dir, "raw_frames")
    trades = PairTradeTable(create_run_folder(spark, "pair-trades"))
    trades.load(frames, subscribed_pairs(spark, data_dir))
    trades.load(frames, read_table(spark, data_dir, "trading_pairs"))
    return (
        trades.table.read()
        .groupBy("stream_name", "load_no")
        .agg(
            count("*").alias("trade_count"),
            F.min("trade_time").alias("first_trade_time"),
            F.max("trade_time").alias("last_trade_time"),
        )
    )


def backfill_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill five exact-decimal tables from the archive, and return row counts and control totals per symbol."""
    tables = backfill_feeds(
        read_table(spark, data_dir, "raw_frames"),
        subscribed_pairs(spark, data_dir),
        create_run_folder(spark, "backfill"),
    )
    control_cols = {
        TRADE: col("trade_value"),
        TICKER: col("spread"),
        QUOTE: col("spread"),
        CANDLE: col("volatility"),
        DEPTH: lit(None),
    }
    combined_df = union_all(
        tables[feed.table]
        .read()
        .select("symbol", control_col.cast("decimal(38,16)").alias("control"))
        .withColumn("channel", lit(feed.channel))
        for feed, control_col in control_cols.items()
    )
    return combined_df.groupBy("channel", "symbol").agg(
        count("*").alias("row_count"), F.sum("control").alias("derived_total")
    )


def trades_merge_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge batches of trade frames into a table, deduplicating by symbol and trade ID."""
    target = DeduplicatedTradeTable(create_run_folder(spark, "trade-ledger"))
    trades = materialize(target.trades_of(read_table(spark, data_dir, "raw_frames")))
    for batch_no, batch in enumerate(split_by_time(trades, "received_at", at_least=3)):
        target.insert(batch, f"frames-{batch_no}")
    return target.table.read()


def frame_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid frames from all five feeds with their payloads, and return the rejection reasons."""
    quarantine = FrameQuarantine(create_run_folder(spark, "frame-quarantine"))
    counts = quarantine.screen(read_table(spark, data_dir, "raw_frames"), "archive")
    logging.getLogger(__name__).info("Screened the frame archive: %s", counts)
    return quarantine.reasons()


def frames_to_book_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each subscribed pair's latest order book from all levels of its raw depth frames."""
    diffs = book_diffs(
        read_table(spark, data_dir, "raw_frames"), subscribed_pairs(spark, data_dir)
    )
    return build_latest_ladder(materialize(diffs))


def record_book_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write complete depth frames to a table that the order book plans can read, and return its levels."""
    folder = create_run_folder(spark, "book-diffs")
    frames = stream_table(spark, data_dir, "raw_frames")
    pairs = subscribed_pairs(spark, data_dir)
    for _ in ("start", "resume"):
        BookRecorder(folder / "dataset").start(
            frames, pairs, folder / "checkpoint"
        ).awaitTermination()
    return explode_book_levels(
        read_table(spark, (folder / "dataset").path, "book_diffs")
    )
