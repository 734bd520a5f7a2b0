"""Starting offsets and missing offset detection for file-based topics. The Kafka source has its own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc

from marketflow.sources.folders import Folder
from marketflow.sources.tables import BatchTable


class MissingOffsetsError(RuntimeError):
    """Raised when a topic is missing offsets that its consumer should have received."""


class Backlog:
    """Each topic partition's last offset and message count at the time the consumer first started.

    It is stored in the consumer's ``checkpoint``, and is empty if it started from the earliest offsets.
    """

    def __init__(self, checkpoint: Folder):
        self._checkpoint = checkpoint
        schema = "partition_no bigint, backlog_end bigint, skipped_count bigint"
        self._ends = BatchTable(checkpoint / "backlog", schema)

    def skip(self, messages: DataFrame) -> None:
        """Record ``messages`` as the backlog to skip, unless the consumer already has a saved position."""
        if not self._ends.batches() and not (self._checkpoint / "metadata").exists():
            aggregates = F.max("offset_no").alias("backlog_end"), F.count("*").alias(
                "skipped_count"
            )
            self._ends.append(
                messages.groupBy("partition_no").agg(*aggregates), "start"
            )

    def after(self, messages: DataFrame) -> DataFrame:
        """Filter the backlog out of a batch or stream, keeping all messages from new partitions."""
        if not self._ends.batches():
            return messages
        end_offsets = self._ends.read().withColumnRenamed("partition_no", "ended")
        is_backlog = (col("partition_no") == col("ended")) & (
            col("offset_no") <= col("backlog_end")
        )
        return messages.join(end_offsets, is_backlog, "left_anti")

    def account(self, df: DataFrame, **counts: Column) -> DataFrame:
        """Report each partition's backlog, the offset range of ``df`` after it, and the missing offset count.

        ``counts`` are additional aggregates over ``df``. All counts default to 0.
        """
        offset_stats = df.groupBy("partition_no").agg(
            F.count("*").alias("indexed_count"),
            F.min("offset_no").alias("first_offset"),
            F.max("offset_no").alias("last_offset"),
            *(count.alias(name) for name, count in counts.items()),
        )
        expected_count = col("last_offset") - coalesce(
            "backlog_end", col("first_offset") - 1
        )
        lost_count = (expected_count - col("indexed_count")).alias("lost_count")
        joined = self._ends.read().join(offset_stats, "partition_no", "full")
        report = joined.select(*joined.drop(*counts).columns, lost_count, *counts)
        return report.fillna(
            0, ["skipped_count", "indexed_count", "lost_count", *counts]
        )

    def require_complete(self, messages: DataFrame, topic: str) -> None:
        """Raise ``MissingOffsetsError`` if ``messages`` have an offset gap after the backlog."""
        incomplete_partitions = self.account(self.after(messages)).where(
            "lost_count > 0"
        )
        if worst := incomplete_partitions.orderBy(
            desc("lost_count"), "partition_no"
        ).first():
            raise MissingOffsetsError(
                f"partition {worst.partition_no} of {topic} lacks {worst.lost_count} offsets"
            )
