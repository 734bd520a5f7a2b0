"""Convert topic messages into history records, the input to all analyses and live views."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, raise_error, unix_millis, when
from pyspark.sql.streaming import StreamingQuery

from marketflow.feeds import FRAME_ID, Feed, Numbers
from marketflow.ingest.messages import decode
from marketflow.sources.brokers import TopicSource
from marketflow.sources.dataset import HISTORY_TABLES
from marketflow.sources.folders import Folder
from marketflow.sources.sinks import ParquetSink
from marketflow.streaming.control import run_concurrently, start_stream

MAX_PARTITIONS = 2**16


def parse_history_records(
    messages: DataFrame, feed: Feed, by_frame: bool = False
) -> DataFrame:
    """Decode each message in a batch or stream into one record with exact decimals.

    ``record_id`` is derived from the broker offset and partition. ``by_frame`` uses the frame ID
    instead, which a collector includes when run with the same option.
    """
    partition_limit_error = raise_error(
        lit(f"record ids allow for {MAX_PARTITIONS} partitions of a topic")
    )
    partition = when(
        col("partition_no") >= MAX_PARTITIONS, partition_limit_error
    ).otherwise(col("partition_no"))
    with_metadata = messages.withColumns(
        {
            "position": col("offset_no") * MAX_PARTITIONS + partition,
            "arrival_time": unix_millis("broker_time"),
        }
    )
    source_feed, id_column = (
        (feed.with_fields(FRAME_ID), FRAME_ID.name) if by_frame else (feed, "position")
    )
    records = decode(
        with_metadata, source_feed, Numbers.DECIMAL, "position", "arrival_time"
    )
    field_names = (field.name for field in feed.fields)
    return records.select(
        col(id_column).alias("record_id"), *field_names, "arrival_time"
    )


def read_history_streams(
    source: TopicSource, by_frame: bool = False
) -> dict[str, DataFrame]:
    """Read the five topics as streams of history records, keyed by table name."""
    return {
        table: parse_history_records(source.stream(feed.topic), feed, by_frame)
        for table, feed in HISTORY_TABLES.items()
    }


def start_recording(
    streams: Mapping[str, DataFrame],
    dataset: Folder,
    checkpoints: Folder,
    every: str | None = None,
) -> Iterator[StreamingQuery]:
    """Start a query per stream that appends each record exactly once to its table in ``dataset``."""
    for table, records in streams.items():
        writer = ParquetSink(dataset).writer(records, f"{table}.parquet")
        yield start_stream(writer, checkpoints / table, every)


def record_history(source: TopicSource, dataset: Folder, checkpoints: Folder) -> None:
    """Incrementally load the five topics into the history tables of ``dataset``."""
    run_concurrently(
        start_recording(read_history_streams(source), dataset, checkpoints)
    )
