"""Topic sources and publishers backed by Kafka, a file-based broker or a message archive."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    split,
    timestamp_micros,
    unix_micros,
)

from marketflow.sources.dataset import SCHEMAS, file_stream_reader, stream_parquet
from marketflow.sources.folders import Folder

POSITION_COLUMNS = ("partition_no", "offset_no", "broker_time")


class TopicSource(Protocol):
    def stream(self, topic: str, bounded: bool = True) -> DataFrame:
        """Stream the topic's messages as ``POSITION_COLUMNS`` and a binary ``payload``.

        A ``bounded`` stream splits a backlog into size-limited micro-batches, regardless of time. Jobs
        that depend on arrival order therefore read all available messages in each micro-batch.
        """


class Publisher(Protocol):
    def publish(self, messages: DataFrame, delivery_id: str) -> None:
        """Synchronously publish a batch with columns ``topic``, ``key`` and ``value``.

        ``delivery_id`` identifies the batch using letters, digits and hyphens. Retries reuse the same ID.
        """


@dataclass(frozen=True)
class KafkaBroker:
    """Kafka topic source and publisher. Requires Spark's Kafka connector on the classpath.

    Kafka writes are at-least-once: a retried delivery can produce duplicate messages.
    """

    spark: SparkSession
    servers: str
    starting_offsets: str = "earliest"
    fail_on_lost_offsets: bool = False
    max_batch_messages: int = 50_000_000
    client_settings: Mapping[str, str] = field(default_factory=dict)

    def connection_options(self) -> dict[str, str]:
        settings = {"bootstrap.servers": self.servers, **self.client_settings}
        return {f"kafka.{key}": value for key, value in settings.items()}

    def read_options(self, topic: str, bounded: bool = True) -> dict[str, str]:
        return {
            **self.connection_options(),
            "subscribe": topic,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": str(self.fail_on_lost_offsets).lower(),
            **(
                {"maxOffsetsPerTrigger": str(self.max_batch_messages)}
                if bounded
                else {}
            ),
            # Split Kafka partitions that are skewed by a high-volume symbol.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }

    def stream(self, topic: str, bounded: bool = True) -> DataFrame:
        records = (
            self.spark.readStream.format("kafka")
            .options(**self.read_options(topic, bounded))
            .load()
        )
        return self.as_messages(records)

    def publish(self, messages: DataFrame, delivery_id: str) -> None:
        records = messages.select("topic", "key", "value")
        records.write.format("kafka").options(**self.connection_options()).save()

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Map the Kafka connector's columns to this library's message schema."""
        return records.select(
            col("partition").cast("bigint").alias("partition_no"),
            col("offset").alias("offset_no"),
            col("timestamp").alias("broker_time"),
            col("value").alias("payload"),
        )


@dataclass(frozen=True)
class FolderBroker:
    """File-based broker that stores topics as text files under ``<root>/delivery=<id>/topic=<name>/``.

    Each line holds a message's partition, offset, timestamp in microseconds and JSON payload, separated
    by tabs. The timestamp is the message's ``received_at``, falling back to the publish time. Offsets
    are increasing but not contiguous, and each topic supports one publisher at a time. Deliveries are
    atomic and idempotent: an existing delivery is never rewritten.
    """

    root: Folder

    def publish(self, messages: DataFrame, delivery_id: str) -> None:
        target = self.root / f"delivery={delivery_id}"
        counter = self.root / "_next-offset"
        if target.exists():
            return
        base_offset = max(map(int, counter.names()), default=0)
        # The lower 33 bits of this ID hold the row number within the partition.
        offset = base_offset + monotonically_increasing_id() % 2**33
        received_at = (
            col("received_at") if "received_at" in messages.columns else lit(None)
        )
        broker_time = coalesce(received_at, current_timestamp())
        line = concat_ws(
            "\t", spark_partition_id(), offset, unix_micros(broker_time), "value"
        )
        staging = self.root.staging()
        messages.select("topic", line.alias("line")).write.partitionBy("topic").text(
            staging.path
        )

        # Topic count times the largest file size in bytes is an upper bound on the messages per task.
        next_offset_marker = counter / str(
            base_offset + len(staging.names()) * staging.largest_file_bytes()
        )
        (counter / str(base_offset)).create()
        if not next_offset_marker.exists():
            (counter / str(base_offset)).move_to(next_offset_marker)
        staging.move_to(target)

    def stream(self, topic: str, bounded: bool = True) -> DataFrame:
        return self._messages(file_stream_reader(self.root.spark, bounded), topic)

    def read(self, topic: str) -> DataFrame:
        """Read all messages published to the topic so far."""
        return self._messages(self.root.spark.read, topic)

    def _messages(self, reader, topic: str) -> DataFrame:
        # An empty delivery lets a consumer start before the topic's first message.
        (self.root / "delivery=none" / f"topic={topic}").create()
        pattern = (self.root / "delivery=*" / f"topic={topic}").path
        partition, offset, timestamp_us, payload = (
            split("value", "\t", 4)[i] for i in range(4)
        )
        return (
            reader.option("recursiveFileLookup", "true")
            .text(pattern)
            .select(
                partition.cast("bigint").alias("partition_no"),
                offset.cast("bigint").alias("offset_no"),
                timestamp_micros(timestamp_us.cast("bigint")).alias("broker_time"),
                payload.cast("binary").alias("payload"),
            )
        )


@dataclass(frozen=True)
class MessageArchive:
    """Parquet archive of broker messages from all topics, with their partitions, offsets and timestamps."""

    spark: SparkSession
    path: str

    def stream(self, topic: str, bounded: bool = True) -> DataFrame:
        messages = stream_parquet(
            self.spark, self.path, SCHEMAS["topic_messages"], bounded
        )
        return messages.where(col("topic") == topic).drop("topic")

    def read(self, topic: str) -> DataFrame:
        """Read all archived messages for the topic."""
        messages = self.spark.read.schema(SCHEMAS["topic_messages"]).parquet(self.path)
        return messages.where(col("topic") == topic).drop("topic")
