"""Dataset schemas and readers. A dataset folder stores each table as a ``<name>.parquet`` file or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from marketflow.feeds import AMOUNT, CANDLE, DEPTH, QUOTE, TICKER, TRADE, Feed


def _history_schema(feed: Feed) -> str:
    """Build the DDL schema of a feed's history table: record ID, typed fields and broker arrival time."""
    fields = ", ".join(f"{field.name} {field.type}" for field in feed.fields)
    return f"record_id bigint, {fields}, arrival_time bigint"


_LEVELS_TYPE = f"array<struct<price: {AMOUNT}, qty: {AMOUNT}>>"

# A table may be partitioned into ``batch=<name>`` folders. The partition column is dropped on read.
BATCH_COLUMN = "batch"

HISTORY_TABLES = {
    "trades": TRADE,
    "best_quotes": QUOTE,
    "depth_updates": DEPTH,
    "candle_updates": CANDLE,
    "ticker_snapshots": TICKER,
}

SCHEMAS = {
    "trading_pairs": (
        "symbol string, base_asset string, quote_asset string, "
        f"tick_size {AMOUNT}, lot_size {AMOUNT}, subscribed boolean"
    ),
    "raw_frames": "frame_id bigint, received_at timestamp, payload string",
    "topic_messages": (
        "topic string, partition_no bigint, offset_no bigint, broker_time timestamp, payload binary"
    ),
    "book_diffs": (
        "record_id bigint, symbol string, event_time bigint, first_update_id bigint, "
        f"last_update_id bigint, bids {_LEVELS_TYPE}, asks {_LEVELS_TYPE}, arrival_time bigint"
    ),
    **{table: _history_schema(feed) for table, feed in HISTORY_TABLES.items()},
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table within the dataset."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a dataset table, using its declared schema to avoid schema inference."""
    return (
        spark.read.schema(SCHEMAS[table])
        .parquet(table_path(data_dir, table))
        .drop(BATCH_COLUMN)
    )


def read_histories(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the history tables of all five feeds, keyed by table name."""
    return {table: read_table(spark, data_dir, table) for table in HISTORY_TABLES}


def subscribed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trading pairs that the collectors subscribe to."""
    return read_table(spark, data_dir, "trading_pairs").where("subscribed")


def file_stream_reader(spark: SparkSession, bounded: bool) -> DataStreamReader:
    """Create a stream reader. If ``bounded``, limit micro-batches to about four input splits per core."""
    limits = (
        {"maxBytesPerTrigger": spark.sparkContext.defaultParallelism * 512 * 2**20}
        if bounded
        else {}
    )
    return spark.readStream.options(**limits)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str, bounded: bool = True
) -> DataFrame:
    """Read Parquet files as a stream, oldest file first."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    # The file source requires a directory or a glob. Using a glob lets the path also be a single file.
    return (
        file_stream_reader(spark, bounded)
        .schema(schema)
        .parquet(f"{parent}{slash}{{{name}}}")
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a dataset table as a stream, with no ordering guarantee."""
    return stream_parquet(spark, table_path(data_dir, table), SCHEMAS[table]).drop(
        BATCH_COLUMN
    )
