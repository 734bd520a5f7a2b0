"""Plans that ingest the topic message archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, unix_micros

from marketflow.analytics.quality import count_rule_violations
from marketflow.feeds import CANDLE, DEPTH, FEEDS, QUOTE, TICKER, TRADE, TRADE_ID, Feed
from marketflow.functions.time import iso_text
from marketflow.ingest.history import record_history
from marketflow.ingest.quarantine import dead_letters, repair_dead_letters
from marketflow.operators.rows import union_all
from marketflow.session import materialize, create_run_folder
from marketflow.sources.brokers import FolderBroker, MessageArchive
from marketflow.sources.dataset import read_histories, read_table, table_path
from marketflow.sources.folders import Folder
from marketflow.sources.sinks import ParquetSink
from marketflow.sources.tables import BatchTable
from marketflow.streaming.indexer import Indexer


def _index_archive(
    folder: Folder, archive_path: str, *feeds: Feed, **labels: int
) -> list[DataFrame]:
    """Index ``archive_path``, resuming from any checkpoints in ``folder``, and return the output tables."""
    sink = ParquetSink(folder / "tables")
    source = MessageArchive(folder.spark, archive_path)
    indexer = Indexer(source, sink, folder / "checkpoints", labels=labels)
    indexer.run(feeds)
    return [sink.read(feed.table, indexer.rows(feed).schema) for feed in feeds]


def _index_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    (table,) = _index_archive(
        create_run_folder(spark, feed.table),
        table_path(data_dir, "topic_messages"),
        feed,
    )
    return table.select(*feed.columns)


def _split_trade_topic(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split trade messages into those up to the midpoint of their time range and those after it."""
    messages = read_table(spark, data_dir, "topic_messages").where(
        col("topic") == TRADE.topic
    )
    micros = unix_micros("broker_time")
    (doubled_midpoint,) = messages.agg(F.min(micros) + F.max(micros)).first()
    is_first_half = 2 * micros <= lit(doubled_midpoint)
    return messages.where(is_first_half), messages.where(~is_first_half)


def _split_backlog(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Split feed messages after each partition's last offset in the first half of its topic's time range."""
    is_feed = col("topic").isin([feed.topic for feed in FEEDS])
    messages = read_table(spark, data_dir, "topic_messages").where(is_feed)
    micros = unix_micros("broker_time")
    partition_keys = ["topic", "partition_no"]
    midpoints = materialize(
        messages.groupBy("topic").agg(
            (F.min(micros) + F.max(micros)).alias("twice_middle")
        )
    )
    first_half = messages.join(midpoints, "topic").where(
        2 * micros <= col("twice_middle")
    )
    end_offsets = materialize(
        first_half.groupBy(*partition_keys).agg(F.max("offset_no").alias("end"))
    )
    joined_df = messages.join(end_offsets, partition_keys, "left")
    is_backlog = coalesce(col("offset_no") <= col("end"), lit(False))
    return joined_df.where(is_backlog).drop("end"), joined_df.where(~is_backlog).drop(
        "end"
    )


def _read_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid messages from all input splits, rebalanced to avoid small files."""
    return dead_letters(read_table(spark, data_dir, "topic_messages")).hint("rebalance")


def index_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trade topic into its table, adding each trade's value and formatted timestamp."""
    return _index_feed(spark, data_dir, TRADE)


def index_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ticker topic into its table, adding each snapshot's spread and formatted timestamp."""
    return _index_feed(spark, data_dir, TICKER)


def index_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the depth topic into its table, adding each update's formatted timestamp."""
    return _index_feed(spark, data_dir, DEPTH)


def index_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the best-quote topic into its table, adding each quote's spread."""
    return _index_feed(spark, data_dir, QUOTE)


def index_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the candle topic into its table, adding each update's return, range and timestamps."""
    return _index_feed(spark, data_dir, CANDLE)


def index_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all five topics concurrently, and return the row count and time range per table and symbol."""
    tables = _index_archive(
        create_run_folder(spark, "index"),
        table_path(data_dir, "topic_messages"),
        *FEEDS,
    )
    combined_df = union_all(
        table.select(
            lit(feed.table).alias("index_name"),
            "symbol",
            (col(feed.time_column) if feed.time_column else lit(None)).alias("time"),
        )
        for feed, table in zip(FEEDS, tables)
    )
    return combined_df.groupBy("index_name", "symbol").agg(
        count("*").alias("row_count"),
        iso_text(F.min("time")).alias("first_ts"),
        iso_text(F.max("time")).alias("last_ts"),
    )


def index_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the trade topic in three runs sharing a checkpoint, and report which run wrote each message."""
    folder = create_run_folder(spark, "index-resume")
    input_path = (folder / "inbox").path
    for run_no, batch in enumerate(_split_trade_topic(spark, data_dir), start=1):
        batch.write.mode("append").parquet(input_path)
        _index_archive(folder, input_path, TRADE, run_no=run_no)
    (table,) = _index_archive(folder, input_path, TRADE, run_no=3)
    return table.select("partition_no", "offset_no", "run_no", "symbol", "trade_time")


def index_schema_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the trade indexer halfway with a new trade ID column, and read both schema versions together."""
    folder = create_run_folder(spark, "index-schema-change")
    input_path = (folder / "inbox").path
    first_half, second_half = _split_trade_topic(spark, data_dir)
    first_half.write.mode("append").parquet(input_path)
    _index_archive(folder, input_path, TRADE, schema_version=1)
    second_half.write.mode("append").parquet(input_path)
    (table,) = _index_archive(
        folder, input_path, TRADE.with_fields(TRADE_ID), schema_version=2
    )
    return table.select(
        "partition_no",
        "offset_no",
        "schema_version",
        "symbol",
        "trade_time",
        "trade_id",
    )


def index_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the indexer from the latest offsets, resume it, and count skipped, written and lost offsets."""
    folder = create_run_folder(spark, "index-from-latest")
    input_path = (folder / "inbox").path
    sink = ParquetSink(folder / "tables")
    indexer = Indexer(
        MessageArchive(spark, input_path),
        sink,
        folder / "checkpoints",
        from_latest=True,
    )
    for batch in _split_backlog(spark, data_dir):
        batch.write.mode("append").parquet(input_path)
        indexer.run()

    def reconcile_offsets(feed: Feed) -> DataFrame:
        written_df = sink.read(
            feed.table, "partition_no bigint, offset_no bigint, symbol string"
        )
        partition_stats = indexer.backlog(feed).account(
            written_df, symbol_count=count_distinct("symbol")
        )
        return partition_stats.select(lit(feed.topic).alias("topic"), "*")

    return union_all(map(reconcile_offsets, FEEDS))


def topic_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store messages that would decode to nulls with their raw payloads, and return the error details."""
    dead_letter_df = _read_dead_letters(spark, data_dir)
    table = BatchTable(create_run_folder(spark, "dead-letters"), dead_letter_df.schema)
    table.append(dead_letter_df, "archive")
    return table.read().drop("broker_time", "payload")


def dead_letter_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish and return the dead letters that can be repaired unambiguously."""
    dead_letter_df = materialize(_read_dead_letters(spark, data_dir))
    repaired_df = materialize(repair_dead_letters(dead_letter_df))
    FolderBroker(create_run_folder(spark, "mended")).publish(repaired_df, "repair")
    return repaired_df.select(
        "topic",
        "partition_no",
        "offset_no",
        col("key").alias("symbol"),
        col("bad_fields").alias("mended_fields"),
    )


def topics_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five topics to exact-decimal history tables, and run data quality checks before use."""
    folder = create_run_folder(spark, "history")
    source = MessageArchive(spark, table_path(data_dir, "topic_messages"))
    record_history(source, folder / "dataset", folder / "checkpoints")
    history_tables = read_histories(spark, (folder / "dataset").path)
    return count_rule_violations(
        history_tables, read_table(spark, data_dir, "trading_pairs")
    )
